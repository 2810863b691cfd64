"""Table schemas and readers. Each table is a ``<name>.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from standpipe import filesystem

SCHEMAS = {
    "forecast_facts": """
        fact_id bigint, country string, indicator string, status string, unit string,
        scenario string, sector string, access_level string, year int, value double,
        exported_at timestamp, loaded_at timestamp""",
    "forecast_cells": """
        file_id bigint, row_no int, col_no int, year_text string, indicator_code string,
        country string, status string, unit string, scenario_code string, cell string,
        arrived_at timestamp""",
    "survey_rows": """
        workbook_id bigint, sheet string, row_no int, published_at timestamp, country string,
        world_region string, year int, population_k string, rural_basic string,
        urban_basic string, total_basic string, total_safe string, rate_basic string,
        rate_safe string""",
    "country_lookup": "line_no bigint, old_name string, new_name string",
    "indicator_lookup": "line_no bigint, code string, label string",
    "scenario_lookup": "line_no bigint, code string, label string",
    "export_files": "file_name string, arrived_at timestamp, content string",
    "lookup_files": "file_name string, arrived_at timestamp, content string",
    "survey_workbooks": "file_name string, arrived_at timestamp, content binary",
}

BATCH_SIZE_SETTING = "spark.standpipe.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.join(data_dir, f"{name}.parquet")
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only forecast fact table, including duplicates and revisions."""
    return read_table(spark, data_dir, "forecast_facts")


def read_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all survey releases."""
    return read_table(spark, data_dir, "survey_rows")


def watch_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in micro-batches sized by ``spark.standpipe.maxBytesPerBatch``."""
    batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    # A streaming source only accepts a plain path to a folder. A glob can also match a single file.
    pattern = filesystem.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("maxFileAge", "36500d").parquet(pattern)
