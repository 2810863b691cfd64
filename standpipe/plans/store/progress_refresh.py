"""Incrementally refresh the progress report without reprocessing old facts.

The stored report includes each row's unrounded yearly totals. A refresh adds the totals of newly
loaded facts to the affected rows and leaves all other rows unchanged.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import filter_by_keys
from standpipe.plans.dashboard.progress import (
    with_progress_rate,
    get_year_columns,
    pivot_yearly_totals,
)
from standpipe.settings import FAITHFUL, Settings
from standpipe.sinks.merge_table import MergeTable
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import TRAJECTORY_KEY
from standpipe.workspace import resolve_output_folder

PROGRESS_TABLE = "stored_progress"
PROCESSED_FACTS = "counted"
FIRST_EDITION_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)


@dataclass(frozen=True)
class StoredProgress:
    """A stored progress report.

    Each refresh is committed under its high-water mark (the latest ``loaded_at`` processed, in
    microseconds), along with the IDs of the facts at that timestamp. The rows and the watermark are
    therefore updated atomically. Facts must not become visible after others with a later
    ``loaded_at``.
    """

    spark: SparkSession
    folder: str
    settings: Settings = FAITHFUL

    def refresh(self, facts: DataFrame, loaded_before: datetime | None = None) -> bool:
        """Merge the facts loaded since the last refresh and return whether there were any."""
        loaded_at = F.col("loaded_at")
        commits = self._table().commits()
        processed_facts = facts.select("fact_id", "loaded_at").limit(0)
        if commits:
            watermark = F.timestamp_micros(
                F.lit(int(commits[-1].batch.partition("_")[0]))
            )
            path = filesystem.escape_glob(self._counted(commits[-1].batch))
            processed_facts = self.spark.read.schema(processed_facts.schema).parquet(
                path
            )
            pending_at_watermark = facts.filter(loaded_at == watermark).join(
                processed_facts, "fact_id", "left_anti"
            )
            facts = facts.filter(loaded_at > watermark).unionByName(
                pending_at_watermark
            )
        if loaded_before is not None:
            facts = facts.filter(loaded_at < loaded_before)
        latest_micros = facts.agg(F.unix_micros(F.max(loaded_at))).first()[0]
        if latest_micros is None:
            return False

        batch_id = f"{latest_micros}_{uuid.uuid4().hex[:12]}"
        new_watermark = F.timestamp_micros(F.lit(latest_micros))
        processed_facts = processed_facts.union(
            facts.select(*processed_facts.columns)
        ).filter(loaded_at == new_watermark)
        processed_facts.write.parquet(self._counted(batch_id))

        null_rate = F.lit(None).cast("double")
        totals = pivot_yearly_totals(facts, self.settings).withColumns(
            {"previous_rate": null_rate, "existed": F.lit(False)}
        )
        if commits:
            totals = self._added_to_stored(totals)
        progress = with_progress_rate(totals, self.settings)
        refresh_no = F.lit(commits[-1].number + 1 if commits else 0)
        updates = progress.withColumns(
            {"loaded_through": new_watermark, "refresh_no": refresh_no}
        )
        return self._table().merge(batch_id, updates)

    def read(self) -> DataFrame:
        """Read the report.

        ``loaded_through`` is the watermark of the refresh that last updated a row. ``existed`` and
        ``previous_rate`` describe the row before that refresh.
        """
        return self._table().read()

    def changes_since(self, cutoff: datetime) -> DataFrame:
        """Return each row's rate and its last change, if its watermark is ``cutoff`` or later."""
        is_updated = F.col("loaded_through") >= cutoff
        rate = F.col("progress_rate")
        action = (
            F.when(~is_updated, "kept")
            .when(F.col("existed"), "refreshed")
            .otherwise("inserted")
        )
        return self.read().select(
            *TRAJECTORY_KEY,
            rate,
            F.when(is_updated, F.col("previous_rate"))
            .otherwise(rate)
            .alias("previous_rate"),
            action.alias("action"),
        )

    def _counted(self, batch_id: str) -> str:
        return filesystem.join(self.folder, PROCESSED_FACTS, batch_id)

    def _added_to_stored(self, totals: DataFrame) -> DataFrame:
        affected_rows = filter_by_keys(self.read(), totals, TRAJECTORY_KEY).withColumns(
            {"previous_rate": F.col("progress_rate"), "existed": F.lit(True)}
        )
        return (
            totals.unionByName(affected_rows.select(*totals.columns))
            .groupBy(*TRAJECTORY_KEY)
            .agg(
                *[
                    F.sum(column).alias(column)
                    for column in get_year_columns(self.settings)
                ],
                F.max("previous_rate").alias("previous_rate"),
                F.max("existed").alias("existed"),
            )
        )

    def _table(self) -> MergeTable:
        columns = [
            *[f"{name} string" for name in TRAJECTORY_KEY],
            *[f"{name} double" for name in get_year_columns(self.settings)],
            "progress_rate double, previous_rate double, existed boolean",
            "loaded_through timestamp, refresh_no int",
        ]
        return MergeTable(
            self.spark,
            self.folder,
            ", ".join(columns),
            reduce=lambda df: last_per_key(df, TRAJECTORY_KEY, ["refresh_no"]),
        )


def run_incremental_progress_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FIRST_EDITION_CUTOFF,
) -> DataFrame:
    """Refresh the stored progress report and return the changes from loads at or after ``cutoff``.

    Any unprocessed facts loaded before ``cutoff`` are committed first, so changes are measured
    against the report as of that time.
    """
    table_dir = filesystem.join(
        resolve_output_folder(spark, output_dir), PROGRESS_TABLE
    )
    report = StoredProgress(spark, table_dir)
    facts = read_facts(spark, data_dir)
    report.refresh(facts, loaded_before=cutoff)
    report.refresh(facts)
    return report.changes_since(cutoff)
