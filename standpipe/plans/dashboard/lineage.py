"""Cell-level lineage from forecast report figures to their source export cells.

A *figure* is identified by its report and the labels of its own facts; only the difference report
also includes status and year in the key. Each source cell has one of three roles: ``own`` for the
figure's direct inputs, ``baseline`` for the values they are compared with, or ``weight`` for the
population used to weight them. Lineage uses the ``FAITHFUL`` settings and selects facts with the
same filters as the reports.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.grouping import first_per_key
from standpipe.operators.joins import join_on, filter_by_keys
from standpipe.plans.dashboard.differences import (
    DIFFERENCE_REPORT,
    split_scenario_and_baseline_facts,
)
from standpipe.plans.dashboard.fact_table import (
    RUNNING_TOTAL_SPECS,
    SOURCE_ORDER,
    is_cumulative_indicator,
    label_series,
    explode_yearly_facts,
)
from standpipe.plans.dashboard.full_access import (
    FULL_ACCESS_REPORT,
    filter_baseline_access,
    find_first_full_access_years,
)
from standpipe.plans.dashboard.progress import (
    FACTOR_REPORT,
    filter_progress_facts,
    get_rate_report_layout,
)
from standpipe.settings import FAITHFUL
from standpipe.sinks.publish import publish_table
from standpipe.sources.exports import EXPORT_PATTERN, parse_export_series
from standpipe.sources.folders import resolve_source_files
from standpipe.sources.lookups import Lookups, resolve_lookups, read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.vocabulary import (
    BASE,
    BASELINE_JOIN_KEY,
    RATE_INDICATORS,
    TRAJECTORY_KEY,
    VARIANT_KEY,
)
from standpipe.workspace import materialize, resolve_output_folder, scratch_scope, stash

LINEAGE_TABLE = "figure_lineage"
OWN = "own"
BASELINE = "baseline"
WEIGHT = "weight"
FIGURE_KEYS = (*TRAJECTORY_KEY, "status", "year")
CELL_COLUMNS = (*SOURCE_ORDER, "cell_value")
COUNTRY_INDICATOR_KEYS = ["country", "indicator"]


def figure_lineage(series: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per figure, ``role`` and source cell, even if a report repeats the figure.

    ``cell_value`` is the cell's raw value, or null for a missing value that the reports treat as 0.
    Figures that evaluate to null are included.
    """
    raw_settings = replace(FAITHFUL, keep_missing_values=True)
    facts = explode_yearly_facts(
        materialize(label_series(series, lookups)), raw_settings
    )
    facts = stash(
        facts.select(*FIGURE_KEYS, *SOURCE_ORDER, F.col("value").alias("cell_value"))
    )
    lineage_by_report = {
        FULL_ACCESS_REPORT.name: _trace_full_access_cells(
            facts, lookups.without_blanks().country
        ),
        get_rate_report_layout().name: {
            OWN: filter_progress_facts(facts).select(*TRAJECTORY_KEY, *CELL_COLUMNS)
        },
        FACTOR_REPORT.name: _trace_factor_cells(facts),
        DIFFERENCE_REPORT.name: _trace_difference_cells(facts),
    }
    tagged_dfs = [
        cells.withColumns({"report": F.lit(report), "role": F.lit(role)})
        for report, cells_by_role in lineage_by_report.items()
        for role, cells in cells_by_role.items()
    ]
    lineage = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return lineage.select("report", *FIGURE_KEYS, "role", *CELL_COLUMNS)


def publish_lineage(
    spark: SparkSession,
    exports: DataFrame | str,
    lookups: Lookups | str,
    output_dir: str,
) -> DataFrame:
    """Overwrite the lineage table from a folder or archive of exports and return it."""
    with scratch_scope():
        series = parse_export_series(
            resolve_source_files(spark, exports, EXPORT_PATTERN)
        )
        lineage = figure_lineage(series, resolve_lookups(spark, lookups))
        return publish_table(lineage, output_dir, LINEAGE_TABLE)


def run_report_figure_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace every figure in the four forecast reports to its cells in the archived exports."""
    exports = read_table(spark, data_dir, "export_files")
    lookups = read_lookup_tables(spark, data_dir)
    return publish_lineage(
        spark, exports, lookups, resolve_output_folder(spark, output_dir)
    )


def _trace_full_access_cells(
    facts: DataFrame, countries: DataFrame
) -> dict[str, DataFrame]:
    """Return source cells through the first full-access year, or all years if there is none."""
    first_years = find_first_full_access_years(
        facts.withColumnRenamed("cell_value", "value")
    )
    first_years = filter_by_keys(
        first_years, countries.withColumnRenamed("code", "country"), ["country"]
    )
    in_search_range = F.col("year") <= F.coalesce("first_year", "year")
    cells = join_on(
        filter_baseline_access(facts), first_years, COUNTRY_INDICATOR_KEYS
    ).filter(in_search_range)
    return {OWN: cells.select(*TRAJECTORY_KEY, *CELL_COLUMNS)}


def _trace_factor_cells(facts: DataFrame) -> dict[str, DataFrame]:
    """Return source cells for each scenario rate and the single baseline rate it is divided by."""
    cells = filter_progress_facts(facts).select(*TRAJECTORY_KEY, *CELL_COLUMNS)
    is_base = F.col("scenario") == BASE
    rate_keys = stash(cells.select(*TRAJECTORY_KEY).distinct())
    baseline_keys = first_per_key(
        rate_keys.filter(is_base), COUNTRY_INDICATOR_KEYS, ["sector", "access_level"]
    )
    baseline_cells = filter_by_keys(
        cells.filter(is_base), baseline_keys, TRAJECTORY_KEY
    ).select(*COUNTRY_INDICATOR_KEYS, *CELL_COLUMNS)
    return {
        OWN: filter_by_keys(
            cells.filter(~is_base), baseline_keys, COUNTRY_INDICATOR_KEYS
        ),
        BASELINE: join_on(
            rate_keys.filter(~is_base), baseline_cells, COUNTRY_INDICATOR_KEYS
        ),
    }


def _trace_difference_cells(facts: DataFrame) -> dict[str, DataFrame]:
    """Return the difference report's source cells by role.

    Each side joins to distinct figure keys, so duplicates don't fan out as they do in the report.
    """
    scenarios, baseline = split_scenario_and_baseline_facts(facts)
    own_cells = filter_by_keys(scenarios, baseline, BASELINE_JOIN_KEY)
    figures = stash(own_cells.select(*FIGURE_KEYS).distinct())
    baseline_cells = join_on(
        figures, baseline.select(*BASELINE_JOIN_KEY, *CELL_COLUMNS), BASELINE_JOIN_KEY
    )

    weight_keys = ["country", "year", *VARIANT_KEY]
    population = scenarios.filter(F.col("indicator") == FAITHFUL.weight_indicator)
    rate_figures = figures.filter(F.col("indicator").isin(*RATE_INDICATORS))
    return {
        OWN: _add_running_total_sources(
            own_cells.withColumn("total_of", F.col("scenario")), facts
        ),
        BASELINE: _add_running_total_sources(
            baseline_cells.withColumn("total_of", F.lit(BASE)), facts
        ),
        WEIGHT: join_on(
            rate_figures, population.select(*weight_keys, *CELL_COLUMNS), weight_keys
        ),
    }


def _add_running_total_sources(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Expand the running totals in ``cells`` to all contributing cells.

    ``total_of`` holds each total's scenario. A figure's last running total includes all earlier
    ones, so only the last is joined to the contributing cells.
    """
    partition_cols, order_cols = RUNNING_TOTAL_SPECS[FAITHFUL.accumulation]
    sort_key = F.struct(*order_cols)
    join_keys = ["country", "indicator", "total_of"]
    upper_bounds = (
        cells.filter(is_cumulative_indicator())
        .groupBy(*FIGURE_KEYS, "total_of")
        .agg(F.max(sort_key).alias("end"))
    )
    source_cells = (
        facts.filter(is_cumulative_indicator())
        .select(*partition_cols, *CELL_COLUMNS)
        .toDF(*join_keys, *CELL_COLUMNS)
    )
    contributing_cells = (
        join_on(source_cells, upper_bounds, join_keys)
        .filter(sort_key <= F.col("end"))
        .drop("end")
    )
    return (
        cells.filter(~is_cumulative_indicator())
        .unionByName(contributing_cells)
        .drop("total_of")
    )
