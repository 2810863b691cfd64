"""Compute the record-level diff between two dashboard editions.

Both editions are read from the same CSV files that the dashboard consumes. Files with matching
checksums are skipped, so unchanged reports are never scanned.
"""

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe import filesystem
from standpipe.plans.dashboard.publication import PUBLICATION
from standpipe.sinks.csv_report import read_cells
from standpipe.sinks.editions import VersionedOutput
from standpipe.sinks.publish import Manifest
from standpipe.workspace import create_empty_df

RECORD_SCHEMA = (
    "report string, record array<struct<header string, cell string>>, change int"
)


def edition_changes(
    spark: SparkSession, output_dir: str, old: int | None = None, new: int | None = None
) -> DataFrame:
    """Return each ``record`` whose count in a ``report`` differs between two editions.

    ``new`` defaults to the current edition and ``old`` to the one before ``new``. A record maps
    headers to non-empty cells, so row order, column order and new empty columns are ignored.
    ``change`` is the number of occurrences added (positive) or removed (negative). An updated
    value appears as one removed record and one added record.
    """
    output = VersionedOutput(spark, output_dir, PUBLICATION)
    new_manifest = output.manifest(new)
    old_manifest = output.manifest(new_manifest["number"] - 1 if old is None else old)

    change_dfs = [create_empty_df(spark, StructType.fromDDL(RECORD_SCHEMA))]
    for manifest, other, sign in (
        (new_manifest, old_manifest, 1),
        (old_manifest, new_manifest, -1),
    ):
        edition_dir = filesystem.join(output.address, manifest["edition"])
        for report, entry in manifest["reports"].items():
            if changed_files := _find_unmatched_files(report, manifest, other):
                paths = [filesystem.join(edition_dir, name) for name in changed_files]
                records = _read_records(spark, paths, entry["header"])
                change_dfs.append(records.select(F.lit(report), "record", F.lit(sign)))
    return (
        reduce(DataFrame.union, change_dfs)
        .groupBy("report", "record")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .withColumn("record", F.map_from_entries("record"))
    )


def _find_unmatched_files(
    report: str, manifest: Manifest, other: Manifest
) -> list[str]:
    """Return the report's files that have no one-to-one checksum match in the other edition."""
    checksum_counts = Counter(
        other["sha256"][name] for name in other["reports"][report]["files"]
    )
    unmatched = []
    for name in manifest["reports"][report]["files"]:
        checksum_counts[checksum := manifest["sha256"][name]] -= 1
        if checksum_counts[checksum] < 0:
            unmatched.append(name)
    return unmatched


def _read_records(
    spark: SparkSession, paths: list[str], header: list[str]
) -> DataFrame:
    cells = read_cells(spark, paths, len(header))
    cells = cells.select(
        F.lit(header).alias("header"), F.array(*cells.columns).alias("cell")
    )
    non_null_pairs = F.filter(
        F.arrays_zip("header", "cell"), lambda pair: pair["cell"].isNotNull()
    )
    return cells.select(F.sort_array(non_null_pairs).alias("record"))
