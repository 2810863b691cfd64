"""Export the full fact store as sorted CSV files small enough for a dashboard tool to load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe.operators.joins import join_on
from standpipe.operators.ordering import SlicedOrder
from standpipe.sinks.csv_files import MAX_FILE_BYTES
from standpipe.sinks.csv_report import Report, read_csv
from standpipe.sinks.publish import new_edition
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import TRAJECTORY_KEY
from standpipe.workspace import materialize, resolve_output_folder, stash

FACT_EXPORT = "fact_export"
SORT_COLUMNS = (*TRAJECTORY_KEY, "status", "year", "fact_id")
SCHEMA = """
    fact_id bigint, country string, indicator string, status string, scenario string,
    sector string, access_level string, unit string, year int, value double"""


def write_ordered_facts(
    facts: DataFrame, path: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Write the facts globally sorted by ``SORT_COLUMNS``, with files ordered by name."""
    export_df = facts.select(*StructType.fromDDL(SCHEMA).names)
    Report.plain(FACT_EXPORT, export_df, SORT_COLUMNS).write(
        export_df, path, max_file_bytes
    )


def read_ordered_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, adding each row's 1-based ``position`` across the files.

    The position is derived from the row's physical location without re-sorting, so it reflects the
    order on disk. Each file is read by a single task, so its rows get consecutive IDs.
    """
    schema = StructType.fromDDL(SCHEMA)
    location_columns = {
        "_file": F.col("_metadata.file_name"),
        "_id": F.monotonically_increasing_id(),
    }
    export_df = materialize(read_csv(spark, path, schema).withColumns(location_columns))
    file_stats = export_df.groupBy("_file").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    end_offsets = stash(
        SlicedOrder([], ["_file"]).running(file_stats, "_end", F.col("_rows"))
    )
    position = F.col("_end") - (F.col("_last_id") - F.col("_id"))
    return join_on(export_df, end_offsets, ["_file"]).select(
        "fact_id", position.alias("position"), *schema.names[1:]
    )


def run_ordered_fact_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Publish the fact store as sorted CSV files and return the rows read back from them."""
    with new_edition(
        spark, resolve_output_folder(spark, output_dir), FACT_EXPORT
    ) as version_dir:
        write_ordered_facts(read_facts(spark, data_dir), version_dir, max_file_bytes)
    return read_ordered_facts(spark, version_dir)
