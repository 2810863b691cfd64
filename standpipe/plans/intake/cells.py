"""Audit how cleaning and labelling affect cell-level exports.

Retried transfers produce duplicate cells, so each audit deduplicates before counting. Lookups are
joined after aggregation, when few rows remain.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe.functions.classify import (
    access_level_of,
    fits_sector,
    horizon_of,
    sector_of,
)
from standpipe.functions.text import (
    fold,
    forecast_value,
    strip_semicolons,
    strip_subscripts,
    to_year,
)
from standpipe.operators.joins import join_on, recode, with_group_aggregates
from standpipe.operators.reshape import unpivot_measures
from standpipe.settings import FAITHFUL
from standpipe.sources.exports import REQUIRED_HEADERS
from standpipe.sources.lookups import Lookups, get_latest_labels, read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.vocabulary import VARIANT_KEY
from standpipe.workspace import materialize

CELL_KEYS = ("file_id", "row_no", "col_no")


def layout_error_reason() -> Column:
    """Return a cell's layout error (``bad_header`` or ``bad_year``), or null if it has none."""
    is_missing_header = F.greatest(*[F.col(name).isNull() for name in REQUIRED_HEADERS])
    return F.when(is_missing_header, "bad_header").when(
        to_year(F.col("year_text")).isNull(), "bad_year"
    )


def audit_unmapped_codes(cells: DataFrame, lookups: Lookups) -> DataFrame:
    """Return codes that have no lookup label, with cell and file counts and a suggested match.

    The ``suggestion`` is a labelled code that differs only in case, semicolons or outer spaces.
    """
    code_exprs = {
        "indicator": strip_subscripts(F.col("indicator_code")),
        "scenario": strip_semicolons(F.col("scenario_code")),
        "country": F.col("country"),
    }
    code_counts = (
        unpivot_measures(
            _count_cells(cells, "file_id", *REQUIRED_HEADERS),
            "kind",
            "code",
            code_exprs,
        )
        .filter(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(F.sum("cells").alias("cells"), F.count_distinct("file_id").alias("files"))
    )
    current_labels = lookups.in_force()
    normalized_code = fold(strip_semicolons(F.col("code")))
    suggestions = (
        current_labels.filter(F.col("label").isNotNull())
        .groupBy("kind", normalized_code.alias("loosely"))
        .agg(F.min("code").alias("suggestion"))
    )
    unmapped = (
        join_on(code_counts, current_labels, ["kind", "code"], "left")
        .filter(F.col("label").isNull())
        .withColumns(
            {"listed": F.col("line_no").isNotNull(), "loosely": normalized_code}
        )
    )
    with_suggestions = join_on(unmapped, suggestions, ["kind", "loosely"], "left")
    return with_suggestions.select(
        "kind", "code", "listed", "cells", "files", "suggestion"
    )


def audit_cell_loss(
    cells: DataFrame, lookups: Lookups, end_year: int = FAITHFUL.end_year
) -> DataFrame:
    """Count the cells that each cleaning rule drops, zero-fills or keeps, per file."""
    flagged_cells = cells.withColumns(
        {
            "fault": layout_error_reason(),
            "too_late": to_year(F.col("year_text")) > end_year,
            "unreadable": forecast_value(F.col("cell")).isNull(),
        }
    )
    counts = _count_cells(
        flagged_cells, "file_id", *REQUIRED_HEADERS, "fault", "too_late", "unreadable"
    )
    country_lookup = get_latest_labels(lookups.country).select(
        F.col("code").alias("country"), "line_no"
    )
    outcome = F.coalesce(
        "fault",
        F.when(F.col("line_no").isNull(), "unlisted_country")
        .when(F.col("too_late"), "after_end_year")
        .when(~fits_sector(F.col("indicator"), F.col("scenario_code")), "other_sector")
        .when(F.col("unreadable"), "zero_filled")
        .otherwise("kept"),
    )
    return (
        counts.withColumn("indicator", strip_subscripts(F.col("indicator_code")))
        .transform(recode, "indicator", get_latest_labels(lookups.indicator))
        .transform(join_on, country_lookup, ["country"], "left")
        .groupBy("file_id", outcome.alias("outcome"))
        .agg(F.sum("cells").alias("cells"))
        .withColumn(
            "share", F.col("cells") / F.sum("cells").over(Window.partitionBy("file_id"))
        )
    )


def build_scenario_code_catalog(cells: DataFrame, lookups: Lookups) -> DataFrame:
    """Build a catalog of scenario codes with their labels and classifications.

    ``same_variant_codes`` counts the codes that map to one variant; reports can't distinguish them.
    """
    code = F.col("scenario_code")
    catalog = (
        _count_cells(cells.filter(code.isNotNull()), "scenario_code", "country")
        .groupBy("scenario_code")
        .agg(F.sum("cells").alias("cells"), F.count("country").alias("countries"))
        .withColumn("scenario", strip_semicolons(code))
        .transform(recode, "scenario", get_latest_labels(lookups.scenario))
        .withColumn("scenario", strip_semicolons(F.col("scenario")))
        .select(
            "scenario_code",
            "scenario",
            sector_of(code).alias("sector"),
            access_level_of(code).alias("access_level"),
            horizon_of(F.col("scenario")).alias("horizon"),
            "cells",
            "countries",
        )
    )
    return with_group_aggregates(
        materialize(catalog), VARIANT_KEY, same_variant_codes=F.count("*")
    )


def run_unmapped_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered codes that have no label in the stored lookups."""
    return audit_unmapped_codes(*_read_cells_and_lookups(spark, data_dir))


def run_cell_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered cells by cleaning outcome, using the stored lookups."""
    return audit_cell_loss(*_read_cells_and_lookups(spark, data_dir))


def run_scenario_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered scenario codes with their labels and classifications."""
    return build_scenario_code_catalog(*_read_cells_and_lookups(spark, data_dir))


def _read_cells_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookups]:
    return read_table(spark, data_dir, "forecast_cells"), read_lookup_tables(
        spark, data_dir
    )


def _count_cells(cells: DataFrame, *group_keys: str) -> DataFrame:
    deduplicated = cells.select(*dict.fromkeys([*CELL_KEYS, *group_keys])).distinct()
    return deduplicated.groupBy(*group_keys).agg(F.count("*").alias("cells"))
