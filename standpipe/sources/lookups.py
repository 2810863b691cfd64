"""Lookup tables that map countries, indicators and scenarios to their display labels."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arrays import evaluate_once
from standpipe.functions.text import null_if_token
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import join_on
from standpipe.sources.csv_grid import (
    cells_of,
    reassemble_records,
    open_csv_files,
    split_records,
)
from standpipe.sources.folders import list_folder, get_passthrough_columns
from standpipe.sources.tables import read_table
from standpipe.workspace import stash

# The code and label column headers that identify each kind of lookup file.
LOOKUP_HEADERS = {
    "country": ("old_name", "new_name"),
    "indicator": ("Indicator", "New_Indicator"),
    "scenario": ("Scenario", "New_Scenario"),
}


class Lookups(NamedTuple):
    """The three lookup tables, each with ``line_no``, ``code`` and ``label``.

    Codes may be duplicated; ``line_no`` determines which line is the latest. The country lookup
    also defines which countries are reported.
    """

    country: DataFrame
    indicator: DataFrame
    scenario: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, line_no: Column) -> "Lookups":
        """Split rows of ``kind``, ``code`` and ``label`` into the three lookups."""
        numbered = lines.select("kind", line_no.alias("line_no"), "code", "label")
        return cls(
            *[
                numbered.filter(F.col("kind") == kind).drop("kind")
                for kind in cls._fields
            ]
        )

    def without_blanks(self) -> "Lookups":
        """Replace empty codes and labels with null, matching lookups read from CSV."""
        return Lookups(*map(without_blanks, self))

    def in_force(self) -> DataFrame:
        """Union the latest line per code from all three lookups, tagged with ``kind``."""
        tagged = [
            get_latest_labels(lines).withColumn("kind", F.lit(kind))
            for kind, lines in self._asdict().items()
        ]
        return reduce(DataFrame.unionByName, tagged)


def without_blanks(lines: DataFrame) -> DataFrame:
    """Replace empty codes and labels in a lookup with null."""
    return lines.withColumns(
        {name: null_if_token(F.col(name), "") for name in ("code", "label")}
    )


def get_latest_labels(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Return the latest line per code, even if its label is null. Null codes are dropped."""
    latest = last_per_key(
        lines.filter(F.col("code").isNotNull()), ["code"], ["line_no"]
    )
    return (
        without_blanks(latest.withColumn("label", F.trim("label"))) if trim else latest
    )


def read_lookup_tables(spark: SparkSession, data_dir: str) -> Lookups:
    """Read all lookup tables from ``data_dir``."""
    return Lookups(
        *[read_lookup_table(spark, data_dir, kind) for kind in Lookups._fields]
    )


def read_lookup_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read one lookup table from ``data_dir``."""
    return read_table(spark, data_dir, f"{kind}_lookup").toDF(
        "line_no", "code", "label"
    )


def resolve_lookups(spark: SparkSession, source: Lookups | str) -> Lookups:
    """Return the given lookups with blanks replaced by null, or read them from the given folder."""
    if isinstance(source, Lookups):
        return source.without_blanks()
    return read_lookup_folder(spark, source)


def read_lookup_folder(spark: SparkSession, folder: str) -> Lookups:
    """Read the lookups from a folder of CSV files, identifying each file by its header.

    A lookup may span several files, including files in a subfolder named after its kind; they are
    applied in file name order. Unlike a bad delivery, a missing or partly unreadable lookup raises
    an error, because every report would be incomplete or mislabelled.
    """
    files = list_folder(spark, folder, "*.csv", subfolders=list(LOOKUP_HEADERS))
    lines = stash(parse_lookup_lines(files.drop("arrived_at")))
    error_message = F.concat("file_name", F.lit(" is "), "error")
    found_kinds, first_error = lines.agg(
        F.collect_set("kind"), F.min(error_message)
    ).first()
    if first_error is not None:
        raise OSError(f"in {folder}, the lookup file {first_error}")
    for kind, headers in LOOKUP_HEADERS.items():
        if kind not in found_kinds:
            raise FileNotFoundError(
                f"{folder} has no CSV file with the columns {headers}"
            )
    return Lookups.of(lines, line_no=F.struct("file_name", "row_no"))


def parse_lookup_lines(files: DataFrame) -> DataFrame:
    """Parse each record below the header into ``kind``, ``row_no``, ``code`` and ``label``.

    Columns are resolved by name, not position. A file with no data records still produces one row,
    with a null code. Its kind is also null if its header is unrecognised or it has an ``error``.
    """
    whole_files, fragments = open_csv_files(files)
    records = _parse_whole_files(whole_files)
    if fragments is not None:
        records = records.unionByName(
            _parse_fragments(fragments), allowMissingColumns=True
        )
    return records.withColumn("cells", cells_of(F.col("record"))).select(
        *get_passthrough_columns(files),
        "layout.kind",
        "row_no",
        F.try_element_at("cells", F.col("layout.code_at")).alias("code"),
        F.try_element_at("cells", F.col("layout.label_at")).alias("label"),
        "error",
    )


def unusable_lookup_files(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``problem`` for invalid files in ``parse_lookup_lines`` output."""
    problem = F.coalesce("error", F.lit("unknown_header")).alias("problem")
    return lines.filter(F.col("kind").isNull()).select("file_name", problem)


def _detect_layout(header: Column) -> Column:
    """Detect the lookup ``kind`` and the code and label column positions from a header."""
    candidates = [
        F.when(
            F.array_contains(header, code) & F.array_contains(header, label),
            F.struct(
                F.lit(kind).alias("kind"),
                F.array_position(header, code).cast("int").alias("code_at"),
                F.array_position(header, label).cast("int").alias("label_at"),
            ),
        )
        for kind, (code, label) in LOOKUP_HEADERS.items()
    ]
    return F.coalesce(*candidates)


def _parse_whole_files(files: DataFrame) -> DataFrame:
    body = F.when(F.col("layout").isNotNull(), F.slice("records", 2, F.size("records")))
    return (
        files.withColumn("records", evaluate_once(split_records(F.col("content"))))
        .withColumn("header", evaluate_once(cells_of(F.get("records", 0))))
        .withColumn("layout", _detect_layout(F.col("header")))
        .select("*", F.posexplode_outer(body).alias("position", "record"))
        .withColumn("row_no", F.col("position") + 1)
        .drop("content", "records", "header", "position")
    )


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records across all tasks and join each to its file's layout.

    There is one layout per large file. Layouts are persisted so that Spark knows they are small.
    """
    headers = reassemble_records(fragments.filter(F.col("row_no") == 0))
    headers = headers.withColumn("header", evaluate_once(cells_of(F.col("record"))))
    files = headers.withColumn("layout", _detect_layout(F.col("header"))).drop(
        "header", "record", "row_no"
    )
    files = stash(files)
    has_body = F.col("layout").isNotNull() & (F.col("records") > 1)
    layouts = files.filter(has_body).select("location", "layout")
    body = join_on(
        reassemble_records(fragments.filter(F.col("row_no") > 0)), layouts, ["location"]
    )
    return body.unionByName(files.filter(~has_body), allowMissingColumns=True)
