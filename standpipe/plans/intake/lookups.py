"""Load hand-edited lookup files, upsert them into the stored lookups, and resolve rename chains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.operators.chains import resolve_chains
from standpipe.operators.grouping import last_per_key
from standpipe.sinks.csv_report import Report, publish_listing
from standpipe.sinks.publish import new_edition
from standpipe.sources.folders import list_folder
from standpipe.sources.lookups import (
    LOOKUP_HEADERS,
    Lookups,
    get_latest_labels,
    parse_lookup_lines,
    read_lookup_table,
    read_lookup_tables,
    unusable_lookup_files,
)
from standpipe.sources.tables import read_table
from standpipe.workspace import materialize, resolve_output_folder, run_concurrently

UNKNOWN_FILES = "unknown_lookup_files"
MERGED_LOOKUPS = "lookups"


def lookup_edits(lines: DataFrame) -> DataFrame:
    """Deduplicate to the last line per file and code, with the line count in ``occurrences``."""
    lines_with_code = lines.filter(F.col("code").isNotNull())
    occurrences = F.count("*").cast("int")
    return last_per_key(
        lines_with_code, ["file_name", "code"], ["row_no"], occurrences=occurrences
    )


def load_lookup_files(
    spark: SparkSession, lookup_dir: str, output_dir: str
) -> DataFrame:
    """Read the edits from a folder of lookup files and publish a list of unusable files."""
    lines = materialize(
        parse_lookup_lines(list_folder(spark, lookup_dir).drop("arrived_at"))
    )
    publish_listing(unusable_lookup_files(lines), output_dir, UNKNOWN_FILES)
    return lookup_edits(lines).select(
        "file_name", "code", "kind", "label", "row_no", "occurrences"
    )


def lookup_merge(stored_lookups: Lookups, files: DataFrame) -> DataFrame:
    """Upsert the latest edit for each code into the lookups, even if it clears the label.

    Returns one row per kind and code, with the ``action`` taken: inserted, updated or unchanged.
    """
    keys = ["kind", "code"]
    lines = parse_lookup_lines(files).filter(F.col("code").isNotNull()).drop("error")
    latest_edits = last_per_key(lines, keys, ["arrived_at", "file_name", "row_no"])
    previous_labels = stored_lookups.in_force().withColumnRenamed(
        "label", "previous_label"
    )

    has_edit = F.col("file_name").isNotNull()
    action = (
        F.when(F.col("line_no").isNull(), "inserted")
        .when(F.col("label").eqNullSafe(F.col("previous_label")), "unchanged")
        .otherwise("updated")
    )
    return (
        previous_labels.join(latest_edits, keys, "full")
        .withColumn(
            "label", F.when(has_edit, F.col("label")).otherwise(F.col("previous_label"))
        )
        .withColumns({"source_file": F.col("file_name"), "action": action})
        .select(*keys, "label", "previous_label", "source_file", "action")
    )


def write_lookups(lines: DataFrame, folder: str, order: str) -> None:
    """Write ``kind``, ``code`` and ``label`` rows to a folder that the main pipeline can read."""

    def write_lookup(kind: str) -> None:
        report = Report(
            kind, dict(zip(("code", "label"), LOOKUP_HEADERS[kind])), [order]
        )
        report.write(lines.filter(F.col("kind") == kind), filesystem.join(folder, kind))

    run_concurrently(
        lines.sparkSession, *[partial(write_lookup, kind) for kind in LOOKUP_HEADERS]
    )


def resolve_country_renames(country_lookup: DataFrame) -> DataFrame:
    """Resolve each country's rename chain to its final name.

    Labelling applies only one rename, so a chain with more than one hop produces an outdated name.
    A chain that runs into a cycle is flagged ``in_loop`` and has no final name.
    """
    renames = get_latest_labels(country_lookup).select(
        F.col("code").alias("node"), F.nullif("label", "code").alias("next")
    )
    return resolve_chains(renames).select(
        F.col("node").alias("old_name"),
        F.col("end").alias("final_name"),
        F.col("hops").cast("int").alias("hops"),
        F.col("end").isNull().alias("in_loop"),
    )


def run_lookup_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived lookup files into the stored lookups and publish all three as CSV."""
    files = read_table(spark, data_dir, "lookup_files")
    merged = materialize(lookup_merge(read_lookup_tables(spark, data_dir), files))
    with new_edition(
        spark, resolve_output_folder(spark, output_dir), MERGED_LOOKUPS
    ) as version_dir:
        write_lookups(merged, version_dir, order="code")
    return merged


def run_country_rename_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the rename chains in the stored country lookup."""
    return resolve_country_renames(read_lookup_table(spark, data_dir, "country"))
