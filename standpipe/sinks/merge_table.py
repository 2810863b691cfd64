"""A Parquet table with exactly-once batch merges."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from standpipe import filesystem
from standpipe.workspace import create_empty_df

COMMIT_MARKER = "_COMMITTED"
COMPACTED_BATCHES = "_BATCHES"
COMMIT_NAME_PATTERN = re.compile(r"(\d+)\.(\d+)\.([\w-]+)\.\w+")


class Commit(NamedTuple):
    """One merged ``batch``, compacted with all commits from number ``since`` onward."""

    number: int
    since: int
    batch: str
    path: str


def count_parts_to_keep(sizes: Sequence[int], max_parts: int) -> int:
    """Return how many of a table's oldest parts to leave uncompacted when adding a new part.

    The rest are compacted into the new part so the total never exceeds ``max_parts``. An older
    part is included only once the parts after it add up to at least half its size.
    """
    if len(sizes) < max_parts:
        return len(sizes)
    keep_count = max_parts - 1
    while keep_count and sizes[keep_count - 1] <= 2 * sum(sizes[keep_count:]):
        keep_count -= 1
    return keep_count


@dataclass(frozen=True)
class MergeTable:
    """A keyed, single-writer, merge-on-read table.

    A merge writes only the keys in its batch, and a read combines the active commits. A merge that
    would exceed ``max_commits`` compacts the newest commits, including an older one only once they
    add up to half its size. A large table is therefore rewritten only after substantial changes
    have accumulated. Superseded commits are never read again and can be expired.

    A merge is committed once its marker file exists: an interrupted merge is invisible to readers,
    and a replayed batch is skipped.

    Attributes:
        schema: The table schema as a DDL string.
        reduce: Aggregates rows of ``schema`` into one row per key. Combining partial aggregates
            must give the same result as aggregating all rows at once, as with sum, min and max.
            If omitted, batches are appended.
    """

    spark: SparkSession
    folder: str
    schema: str
    reduce: Callable[[DataFrame], DataFrame] | None = None
    max_commits: int = 16

    def merge(self, batch_id: str | int, df: DataFrame) -> bool:
        """Merge a batch and return True, or return False if its ID was already committed."""
        batch_id = str(batch_id)
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(
                f"batch names are made of letters, digits, _ and -, not {batch_id!r}"
            )
        commits = self.commits()
        if batch_id in self._batches(commits):
            return False

        to_compact = self._due_for_folding(commits)
        df = df.select(*StructType.fromDDL(self.schema).names)
        if to_compact:
            df = df.unionByName(self._scan(to_compact))

        number = commits[-1].number + 1 if commits else 0
        since = to_compact[0].since if to_compact else number
        path = filesystem.join(
            self.folder, f"{number:010d}.{since}.{batch_id}.{uuid.uuid4().hex}"
        )
        self._reduced(df).write.parquet(path)
        if to_compact:
            batch_ids = "\n".join(self._batches(to_compact))
            filesystem.write_text(
                self.spark, filesystem.join(path, COMPACTED_BATCHES), batch_ids
            )
        filesystem.touch(self.spark, filesystem.join(path, COMMIT_MARKER))
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        commits = self.commits()
        if not commits:
            return create_empty_df(self.spark, StructType.fromDDL(self.schema))
        stored_df = self._scan(commits)
        return stored_df if len(commits) == 1 else self._reduced(stored_df)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first. Together they cover all completed merges."""
        active = []
        for name in reversed(filesystem.list_folder(self.spark, self.folder)):
            match = COMMIT_NAME_PATTERN.fullmatch(name)
            if match and (not active or int(match[1]) < active[0].since):
                path = filesystem.join(self.folder, name)
                if filesystem.exists(self.spark, filesystem.join(path, COMMIT_MARKER)):
                    active.insert(
                        0, Commit(int(match[1]), int(match[2]), match[3], path)
                    )
        return active

    def _batches(self, commits: list[Commit]) -> list[str]:
        batch_ids = []
        for commit in commits:
            if commit.since < commit.number:
                batches_path = filesystem.join(commit.path, COMPACTED_BATCHES)
                batch_ids += filesystem.read_text(self.spark, batches_path).splitlines()
            batch_ids.append(commit.batch)
        return batch_ids

    def _due_for_folding(self, commits: list[Commit]) -> list[Commit]:
        if len(commits) < self.max_commits:
            return []
        sizes = [filesystem.size(self.spark, commit.path) for commit in commits]
        return commits[count_parts_to_keep(sizes, self.max_commits) :]

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self.reduce(df).select(*df.columns) if self.reduce else df

    def _scan(self, commits: list[Commit]) -> DataFrame:
        paths = [filesystem.escape_glob(commit.path) for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*paths)
