"""Restate the stored fact table after manual edits to the lookups.

Labels are mapped from raw codes and running totals depend on the labels, so facts are rebuilt from
the exported series and then joined to the stored facts on their source cell.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.plans.dashboard.fact_table import (
    FACT_COLUMNS,
    FACT_REPORT,
    SOURCE_ORDER,
    fact_table,
)
from standpipe.plans.intake.lookups import lookup_merge
from standpipe.sinks.publish import new_edition, read_published
from standpipe.sources.exports import parse_export_series
from standpipe.sources.lookups import Lookups, read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.workspace import materialize, resolve_output_folder, scratch_scope, store

LABELLED_FACTS_TABLE = "labelled_facts"
FACTS, LOOKUPS = "facts", "lookups"
LABEL_COLUMNS = ("country", "indicator", "scenario")

# Tolerance for floating-point error when comparing running totals.
EPSILON = 1e-7


def store_facts(series: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Build and publish the facts with the lookup rows used (``kind``, ``code`` and ``label``)."""
    with new_edition(
        series.sparkSession, output_dir, LABELLED_FACTS_TABLE
    ) as version_dir:
        labels = store(
            labels.select("kind", "code", "label"),
            filesystem.join(version_dir, LOOKUPS),
        )
        facts = fact_table(series, Lookups.of(labels, line_no=F.lit(0))).facts
        return store(facts.select(*FACT_COLUMNS), filesystem.join(version_dir, FACTS))


def align_fact_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two fact tables on source cell, into nullable ``old`` and ``new`` structs."""

    def to_fact_struct(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select(*SOURCE_ORDER, F.struct(*FACT_REPORT.headers).alias(alias))

    return to_fact_struct(before, "old").join(
        to_fact_struct(after, "new"), list(SOURCE_ORDER), "full"
    )


def build_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact tables, returning both versions of each fact and an ``action``.

    The action is the first match among ``added``, ``dropped``, ``relabelled``, ``revalued`` and
    ``kept``.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(
            F.greatest(*[old[label] != new[label] for label in LABEL_COLUMNS]),
            "relabelled",
        )
        .when(F.abs(new["value"] - old["value"]) > EPSILON, "revalued")
        .otherwise("kept")
    )
    return align_fact_versions(before, after).select(
        *SOURCE_ORDER,
        action.alias("action"),
        F.coalesce(new["year"], old["year"]).alias("year"),
        *[new[name].alias(name) for name in (*LABEL_COLUMNS, "horizon", "value")],
        *[old[name].alias(f"previous_{name}") for name in (*LABEL_COLUMNS, "value")],
    )


def lookup_edit_restatement(
    exports: DataFrame, lookups: Lookups, edits: DataFrame, output_dir: str
) -> DataFrame:
    """Apply the lookup files in ``edits``, store the restated facts and return the diff.

    If ``output_dir`` has no facts yet, it is first initialized using the unedited ``lookups``.
    Edits are merged into the lookups stored with the facts, so they accumulate across calls.
    """
    read_stored = partial(
        read_published, exports.sparkSession, output_dir, LABELLED_FACTS_TABLE
    )
    with scratch_scope():
        series = materialize(parse_export_series(exports))
        if read_stored(FACTS) is None:
            store_facts(series, lookups.in_force(), output_dir)
        stored_facts = read_stored(FACTS)
        stored_lookups = Lookups.of(read_stored(LOOKUPS), line_no=F.lit(0))
        return build_restatement(
            stored_facts,
            store_facts(series, lookup_merge(stored_lookups, edits), output_dir),
        )


def run_lookup_edit_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the facts from the archived exports using the archived lookup edits."""
    return lookup_edit_restatement(
        read_table(spark, data_dir, "export_files"),
        read_lookup_tables(spark, data_dir),
        read_table(spark, data_dir, "lookup_files"),
        resolve_output_folder(spark, output_dir),
    )
