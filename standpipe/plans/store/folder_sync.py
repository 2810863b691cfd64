"""Incrementally sync a stored fact table as export files are added, modified or deleted.

The store tracks the version of each ingested file. A sync compares these with a directory listing,
reads only new or modified files, and deletes all rows from versions that no longer exist. Running
totals span files, so cumulative facts are stored separately, and any total that gains or loses a
data point is recomputed from the stored yearly values.

The parsed series are stored too, so a change to the lookups or settings rebuilds all facts without
re-reading unchanged files.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.joins import join_on
from standpipe.operators.ordering import with_running_total
from standpipe.plans.dashboard.fact_table import (
    FACT_COLUMNS,
    RUNNING_TOTAL_SPECS,
    SOURCE_ORDER,
    fact_table,
    is_cumulative_indicator,
)
from standpipe.plans.store.restatement import EPSILON, align_fact_versions
from standpipe.settings import FAITHFUL, AccumulationMode, Settings
from standpipe.sinks.layered_store import LayeredStore, Replacement, Update
from standpipe.sources.exports import (
    EXPORT_PATTERN,
    SERIES_SCHEMA,
    REJECTED_PARTS_SCHEMA,
    is_export,
    parse_exports,
)
from standpipe.sources.folders import list_folder
from standpipe.sources.lookups import Lookups, resolve_lookups
from standpipe.storage import CHANGED, MISSING, UNREADABLE
from standpipe.workspace import (
    materialize,
    scratch_scope,
    repartition_evenly,
    run_concurrently,
    stash,
)

SYNCED_EXPORTS = "synced_exports"
FILES = "files"
SERIES = "series"
UNUSABLE = "unusable_parts"
PLAIN_FACTS = "plain_facts"
TOTALLED_FACTS = "totalled_facts"
FILE_VERSION_KEYS = ["file_name", "arrived_at", "stamp"]

FACT_SCHEMA = """
    file_name string, row_no int, col_no int, value double, year int, indicator string, unit string,
    status string, country string, scenario string, sector string, access_level string, horizon int,
    scenario_code string, yearly_value double"""
SCHEMAS = {
    FILES: "file_name string, arrived_at timestamp, stamp string",
    SERIES: SERIES_SCHEMA,
    UNUSABLE: REJECTED_PARTS_SCHEMA,
    PLAIN_FACTS: FACT_SCHEMA,
    TOTALLED_FACTS: FACT_SCHEMA,
}


class SyncResult(NamedTuple):
    """The facts ``before`` and ``after`` a sync, and all currently rejected input (``set_aside``).

    An overwritten file counts towards both ``files_read`` and ``files_withdrawn``.
    """

    before: DataFrame
    after: DataFrame
    set_aside: DataFrame
    files_read: int
    files_withdrawn: int

    def changes(self) -> DataFrame:
        """Diff the facts before and after the sync, returning both values and an ``action``.

        The action is the first match among ``added``, ``removed``, ``revalued`` and ``kept``.
        """
        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(F.abs(new["value"] - old["value"]) > EPSILON, "revalued")
            .otherwise("kept")
        )
        label_columns = ("year", "country", "indicator", "status", "scenario")
        return align_fact_versions(self.before, self.after).select(
            *SOURCE_ORDER,
            action.alias("action"),
            *[F.coalesce(new, old)[name].alias(name) for name in label_columns],
            new["value"].alias("value"),
            old["value"].alias("previous_value"),
        )


def open_synced_exports(spark: SparkSession, store_dir: str) -> LayeredStore:
    """Open the store as of the last completed sync."""
    return LayeredStore(spark, store_dir, SYNCED_EXPORTS, SCHEMAS)


def synced_facts(store: LayeredStore) -> DataFrame:
    """Read the full fact table from the store."""
    return (
        store.read(PLAIN_FACTS).union(store.read(TOTALLED_FACTS)).select(*FACT_COLUMNS)
    )


def sync_export_folder(
    spark: SparkSession,
    export_dir: str,
    lookups: Lookups | str,
    store_dir: str,
    settings: Settings = FAITHFUL,
) -> SyncResult:
    """Sync the stored fact table with the exports currently in ``export_dir``.

    A file that is unreadable, or is deleted or modified during the sync, produces no facts; it is
    rejected and retried on the next run. A missing directory raises an error. An interrupted sync
    leaves the store unchanged, and a sync that detects no changes writes nothing.
    """
    before = after = open_synced_exports(spark, store_dir)
    with scratch_scope():
        lookups, tracked_files = resolve_lookups(spark, lookups), before.read(FILES)
        listing = list_folder(spark, export_dir, EXPORT_PATTERN).filter(is_export())
        untracked_files = listing.join(tracked_files, FILE_VERSION_KEYS, "left_anti")
        new_files, stale_files, config_fingerprint = run_concurrently(
            spark,
            lambda: materialize(repartition_evenly(untracked_files, "file_name")),
            lambda: stash(
                tracked_files.join(listing, FILE_VERSION_KEYS, "left_anti").select(
                    "file_name"
                )
            ),
            lambda: _compute_config_fingerprint(lookups, settings),
        )
        files_read, files_withdrawn = run_concurrently(
            spark, new_files.count, stale_files.count
        )
        config_unchanged = before.notes.get("rules") == config_fingerprint
        if files_read or files_withdrawn or not config_unchanged:
            changes = _read_file_changes(
                new_files, stale_files if files_withdrawn else None
            )
            new_series = changes[SERIES].rows
            if config_unchanged and not settings.drop_repeated_keys:
                changes |= _update_affected_facts(
                    before, new_series, stale_files, lookups, settings
                )
            else:
                retained_series = join_on(
                    before.read(SERIES), stale_files, ["file_name"], "left_anti"
                )
                changes |= _rebuild_facts(
                    retained_series.unionByName(new_series), lookups, settings
                )
            after = before.commit(changes, rules=config_fingerprint)
    facts = map(synced_facts, (before, after))
    return SyncResult(*facts, after.read(UNUSABLE), files_read, files_withdrawn)


def _compute_config_fingerprint(lookups: Lookups, settings: Settings) -> str:
    """Fingerprint the lookups and settings to detect changes that could affect the facts."""
    row_hash = F.xxhash64(F.to_json(F.struct("kind", "code", "label")))
    lookup_checksum = (
        lookups.in_force().agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0]
    )
    return f"{lookup_checksum} {settings!r}"


def _read_file_changes(
    new_files: DataFrame, stale_files: DataFrame | None
) -> dict[str, Update]:
    """Parse new and modified files into per-table updates.

    Failed files are recorded with a null ``stamp``, which matches no version and forces a retry.
    """
    series, rejected_parts = parse_exports(new_files)
    rejected_parts = stash(rejected_parts)
    failed_files = rejected_parts.filter(
        F.col("reason").isin(MISSING, UNREADABLE, CHANGED)
    )
    versions = join_on(
        new_files, failed_files.select("file_name", "reason"), ["file_name"], "left"
    )
    versions = versions.withColumn(
        "stamp", F.when(F.col("reason").isNull(), F.col("stamp"))
    )
    tables = {FILES: versions, SERIES: series, UNUSABLE: rejected_parts}
    return {table: Update(df, stale_files) for table, df in tables.items()}


def _rebuild_facts(
    series: DataFrame, lookups: Lookups, settings: Settings
) -> dict[str, Replacement]:
    """Rebuild all facts from the series.

    Required when deduplication is enabled, as any previously dropped duplicate may become current.
    """
    facts = fact_table(series, lookups, settings).facts
    return {
        PLAIN_FACTS: Replacement(facts.filter(~is_cumulative_indicator())),
        TOTALLED_FACTS: Replacement(facts.filter(is_cumulative_indicator())),
    }


def _update_affected_facts(
    store: LayeredStore,
    new_series: DataFrame,
    stale_files: DataFrame,
    lookups: Lookups,
    settings: Settings,
) -> dict[str, Update]:
    """Build updates that add new facts, delete stale ones and recompute affected running totals."""
    new_facts = fact_table(
        new_series, lookups, replace(settings, accumulation=AccumulationMode.NONE)
    ).facts
    plain_update = Update(new_facts.filter(~is_cumulative_indicator()), stale_files)
    new_cumulative = new_facts.filter(is_cumulative_indicator())
    if settings.accumulation is AccumulationMode.NONE:
        return {
            PLAIN_FACTS: plain_update,
            TOTALLED_FACTS: Update(new_cumulative, stale_files),
        }

    keys, sort_columns = RUNNING_TOTAL_SPECS[settings.accumulation]
    stored_cumulative = store.read(TOTALLED_FACTS)
    deleted_facts = join_on(stored_cumulative, stale_files, ["file_name"], "left_semi")
    affected_keys = stash(
        deleted_facts.select(*keys).union(new_cumulative.select(*keys)).distinct()
    )
    retained_facts = join_on(stored_cumulative, affected_keys, keys, "left_semi")
    retained_facts = join_on(retained_facts, stale_files, ["file_name"], "left_anti")
    yearly_facts = materialize(
        retained_facts.withColumn("value", F.col("yearly_value")).unionByName(
            new_cumulative
        )
    )
    totals = with_running_total(
        yearly_facts, keys, sort_columns, "value", where=F.lit(True)
    )
    return {PLAIN_FACTS: plain_update, TOTALLED_FACTS: Update(totals, affected_keys)}
