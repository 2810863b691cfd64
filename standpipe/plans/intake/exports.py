"""Catalog, stage and validate raw exports before any filtering or labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.text import first_subscript, forecast_value, strip_subscripts
from standpipe.operators.joins import with_group_aggregates
from standpipe.sinks.publish import publish_table
from standpipe.sources import exports
from standpipe.sources.tables import read_table
from standpipe.workspace import materialize, resolve_output_folder

STAGING_TABLE = "export_staging"
QUARANTINE_TABLE = "quarantined_exports"
LAYOUT_ERRORS = ("bad_columns", "bad_records", "ragged_records")


def export_series_catalog(files: DataFrame) -> DataFrame:
    """List each exported series with its year range and count across all files (``copies``)."""
    years = F.col("points.year")
    series = exports.parse_export_series(files).select(
        "file_name",
        "col_no",
        strip_subscripts(F.col("indicator_code")).alias("indicator_code"),
        first_subscript(F.col("indicator_code")).alias("subscript"),
        *("country", "status", "unit", "scenario_code"),
        F.size(years).alias("year_count"),
        F.array_min(years).alias("first_year"),
        F.array_max(years).alias("last_year"),
    )
    series_keys = ["indicator_code", "country", "status", "scenario_code"]
    return with_group_aggregates(materialize(series), series_keys, copies=F.count("*"))


def unpivot_exports(files: DataFrame) -> DataFrame:
    """Unpivot exports to long format. ``cell_state`` is ``number``, ``empty`` or ``junk``."""
    series = exports.parse_export_series(files).withColumn(
        "indicator_code", strip_subscripts(F.col("indicator_code"))
    )
    cell_state = (
        F.when(F.col("value").isNotNull(), "number")
        .when(F.col("cell").rlike("[^ ;]"), "junk")
        .otherwise("empty")
    )
    points = exports.unpivot_series(series).withColumn(
        "value", forecast_value(F.col("cell"))
    )
    return points.select(
        *("file_name", "row_no", "col_no", "year"),
        *exports.HEADER_RECORDS,
        "value",
        cell_state.alias("cell_state"),
    )


def export_file_validation(files: DataFrame) -> DataFrame:
    """Return each file's layout, error counts and ``verdict``: ignored, unusable, flawed or ok.

    For duplicates, ``copy_of`` is the first file name with the same SHA-256 content digest.
    """
    hashed_files = files.select(
        "file_name", "content", F.sha2("content", 256).alias("digest")
    )
    layouts = exports.summarize_file_layouts(hashed_files).select(
        "file_name",
        "records",
        "data_columns",
        F.size("years").alias("year_records"),
        *[F.size(error_col).alias(error_col) for error_col in LAYOUT_ERRORS],
        (F.size("years") - F.size(F.array_distinct("years"))).alias("repeated_years"),
        "digest",
    )
    validation_status = (
        F.when(~exports.is_export(), "ignored")
        .when(F.least("data_columns", "year_records") == 0, "unusable")
        .when(F.greatest(*LAYOUT_ERRORS, "repeated_years") > 0, "flawed")
        .otherwise("ok")
    )
    return (
        with_group_aggregates(
            materialize(layouts), ["digest"], copy_of=F.min("file_name")
        )
        .withColumns(
            {"copy_of": F.nullif("copy_of", "file_name"), "verdict": validation_status}
        )
        .drop("digest")
    )


def run_export_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in the archived exports."""
    return export_series_catalog(read_table(spark, data_dir, "export_files"))


def run_export_unpivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived exports as a typed, long-format staging table and return it."""
    points = unpivot_exports(read_table(spark, data_dir, "export_files"))
    return publish_table(
        points, resolve_output_folder(spark, output_dir), STAGING_TABLE
    )


def run_export_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived exports and copy unusable and flawed files to a quarantine table."""
    files = read_table(spark, data_dir, "export_files")
    validation_results = export_file_validation(files)
    failed = validation_results.filter(F.col("verdict").isin("unusable", "flawed"))
    publish_table(
        failed.join(files, "file_name"),
        resolve_output_folder(spark, output_dir),
        QUARANTINE_TABLE,
    )
    return validation_results
