"""Build the dashboard's key (dimension) tables and the star schema that references them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.operators.dimensions import (
    build_dimensions,
    build_static_dimension,
    build_period_dimension,
)
from standpipe.operators.joins import join_on
from standpipe.operators.reshape import unpivot_measures
from standpipe.plans.measures import get_current_facts
from standpipe.sinks.csv_report import Report, write_listing
from standpipe.sinks.publish import new_edition
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import DASHBOARD_YEARS
from standpipe.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    stash,
    store,
)

KEY_TABLES = "key_tables"
STAR_SCHEMA = "star_schema"

# The header of each key table's label column.
LABEL_HEADERS = {
    "country": "Country",
    "sector": "Sector",
    "commitment": "Commitment",
    "access_level": "Access level",
    "year": "Year",
}

# Dimensions derived from the facts, mapped to their source columns.
OBSERVED_DIMENSIONS = {
    "country": "country",
    "sector": "sector",
    "commitment": "scenario",
}

# Access levels mapped to their labels, in surrogate key order.
ACCESS_LEVEL_LABELS = {"Base": "Base", "SM": "Safely Managed", "ALB": "At Least Basic"}


def dashboard_key_tables(facts: DataFrame) -> DataFrame:
    """Return all five key tables as rows of ``dimension``, ``label`` and ``number``."""
    spark = facts.sparkSession
    return (
        build_dimensions(facts, OBSERVED_DIMENSIONS)
        .unionByName(
            build_static_dimension(
                spark, "access_level", list(ACCESS_LEVEL_LABELS.values())
            )
        )
        .unionByName(build_period_dimension(spark, "year", *DASHBOARD_YEARS))
    )


def build_star_schema(facts: DataFrame, key_tables: DataFrame) -> DataFrame:
    """Replace labels in the current facts with surrogate keys. Unmatched labels get a null key."""
    keyed_facts = get_current_facts(facts, "unit")
    for dimension, column in OBSERVED_DIMENSIONS.items():
        key_lookup = key_tables.filter(F.col("dimension") == dimension).select(
            F.col("label").alias(column), F.col("number").alias(f"{dimension}_key")
        )
        keyed_facts = join_on(keyed_facts, key_lookup, [column], "left")

    level_key = F.array_position(
        F.lit(list(ACCESS_LEVEL_LABELS)), F.col("access_level")
    )
    year = F.col("year").cast("bigint")
    return keyed_facts.select(
        "fact_id",
        *map(_key, OBSERVED_DIMENSIONS),
        F.when(level_key > 0, level_key).alias("access_level_key"),
        F.when(year.between(*DASHBOARD_YEARS), year - DASHBOARD_YEARS[0] + 1).alias(
            "year_key"
        ),
        "indicator",
        "status",
        "unit",
        "value",
    )


def get_key_table_layout(dimension: str) -> Report:
    """Return the report layout for a dimension's key table."""
    return Report(
        dimension, {"number": "Number", "label": LABEL_HEADERS[dimension]}, ["number"]
    )


def validate_foreign_keys(keyed_facts: DataFrame, key_tables: DataFrame) -> None:
    """Raise ``ValueError`` if a non-null foreign key is missing from its key table."""
    foreign_keys = unpivot_measures(
        keyed_facts, "dimension", "number", {name: _key(name) for name in LABEL_HEADERS}
    )
    foreign_keys = foreign_keys.select("dimension", "number").dropna().distinct()
    orphan = foreign_keys.join(key_tables, ["dimension", "number"], "left_anti").first()
    if orphan:
        raise ValueError(
            f"{orphan.dimension} key {orphan.number} is not in its key table"
        )


def count_null_keys(keyed_facts: DataFrame) -> DataFrame:
    """Return one row counting all facts, facts with any null key, and nulls per key."""
    null_checks = {name: _key(name).isNull() for name in LABEL_HEADERS}
    return keyed_facts.select(
        F.count("*").alias("facts"),
        F.count_if(F.greatest(*null_checks.values())).alias("with_null_key"),
        *[
            F.count_if(is_null).alias(f"without_{name}_key")
            for name, is_null in null_checks.items()
        ],
    )


def run_dashboard_key_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each of the five key tables as a separate CSV report and return their union."""
    key_tables = materialize(dashboard_key_tables(read_facts(spark, data_dir)))
    with new_edition(
        spark, resolve_output_folder(spark, output_dir), KEY_TABLES
    ) as edition_dir:
        _write_key_tables(key_tables, edition_dir)
    return key_tables


def run_dashboard_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table, key tables and null key counts, and return the fact table.

    The outputs replace the previous edition atomically, and only if foreign key validation passes.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    facts = read_facts(spark, data_dir)
    key_tables = stash(dashboard_key_tables(facts))
    keyed_facts = build_star_schema(facts, key_tables)

    def write_facts(folder: str) -> DataFrame:
        stored_facts = store(keyed_facts, filesystem.join(folder, "facts"))
        validate_foreign_keys(stored_facts, key_tables)
        write_listing(
            count_null_keys(stored_facts), filesystem.join(folder, "null_keys")
        )
        return stored_facts

    with new_edition(spark, output_dir, STAR_SCHEMA) as edition_dir:
        return run_concurrently(
            spark,
            partial(write_facts, edition_dir),
            partial(_write_key_tables, key_tables, edition_dir),
        )[0]


def _key(dimension: str) -> Column:
    return F.col(f"{dimension}_key")


def _write_key_tables(key_tables: DataFrame, folder: str) -> None:
    def write_table(dimension: str) -> None:
        key_table = key_tables.filter(F.col("dimension") == dimension)
        get_key_table_layout(dimension).write(
            key_table, filesystem.join(folder, dimension)
        )

    run_concurrently(
        key_tables.sparkSession, *[partial(write_table, name) for name in LABEL_HEADERS]
    )
