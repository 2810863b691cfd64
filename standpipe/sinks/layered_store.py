"""Parquet tables with atomic multi-table commits and merge-on-read deletes by key.

A table is a stack of layers. Each layer holds the rows added by one commit, plus tombstones: keys
whose rows in older layers are deleted. A commit therefore writes only its changes, and a read is a
scan with an anti-join against the small set of tombstones. A single manifest lists the layers of
all tables, so an interrupted commit leaves every table unchanged.

Layers are compacted like the commits of a ``MergeTable``. Layers no longer listed in the manifest
are never read again and can be expired.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe import filesystem
from standpipe.operators.joins import join_on
from standpipe.sinks.merge_table import count_parts_to_keep
from standpipe.sinks.publish import new_edition, read_manifest
from standpipe.workspace import create_empty_df, run_concurrently

ROWS, RETIRED = "rows", "retired"
MAX_LAYERS = 8


class Update(NamedTuple):
    """Delete the stored rows that match a key in ``retired``, then insert ``rows``.

    The columns of ``retired`` define the key, which must not change until the table is replaced.
    """

    rows: DataFrame
    retired: DataFrame | None = None


class Replacement(NamedTuple):
    """Overwrite the entire table with ``rows``."""

    rows: DataFrame


class Layer(NamedTuple):
    """Layer metadata: its version (``edition``), ``size`` and tombstone ``key`` columns."""

    edition: str
    size: int
    key: list[str]


class LayeredStore:
    """A snapshot of the tables in ``schemas``, taken on open and unaffected by later commits."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schemas: Mapping[str, str],
        max_layers: int = MAX_LAYERS,
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.schemas = schemas
        self.max_layers = max_layers
        self._manifest = read_manifest(spark, folder, name)

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self._manifest is not None

    @property
    def notes(self) -> dict[str, Any]:
        """The custom metadata recorded by the latest commit."""
        return self._manifest["notes"] if self.exists else {}

    def layers(self, table: str) -> list[Layer]:
        """Return a table's layers, oldest first."""
        entries = self._manifest["layers"].get(table, []) if self.exists else []
        return [Layer(**entry) for entry in entries]

    def read(self, table: str) -> DataFrame:
        """Return a table's rows with deletes applied."""
        return self._live_rows(table, self.layers(table))

    def commit(self, changes: Mapping[str, Update | Replacement], **notes: Any) -> Self:
        """Atomically apply changes to the given tables and return the new snapshot.

        Fails if another commit was made after this store was opened, because the changes may be
        based on stale data.
        """
        layers = {table: self.layers(table) for table in self.schemas}
        metadata = {"notes": notes}
        with new_edition(self.spark, self.folder, self.name, metadata) as version_path:
            if read_manifest(self.spark, self.folder, self.name) != self._manifest:
                raise RuntimeError(f"{self.name} has changed since it was opened")
            writes = [
                partial(self._write, version_path, *change)
                for change in changes.items()
            ]
            layers |= zip(changes, run_concurrently(self.spark, *writes))
            metadata["layers"] = {
                table: [layer._asdict() for layer in stack]
                for table, stack in layers.items()
            }
        return type(self)(
            self.spark, self.folder, self.name, self.schemas, self.max_layers
        )

    def _write(
        self, version_path: str, table: str, change: Update | Replacement
    ) -> list[Layer]:
        """Write a new layer, compacting if needed, and return the table's updated layers."""
        is_update = isinstance(change, Update)
        base_layers, deletes_df = (
            (self.layers(table), change.retired) if is_update else ([], None)
        )
        keep_count = count_parts_to_keep(
            [layer.size for layer in base_layers], self.max_layers
        )
        base_layers, to_compact = base_layers[:keep_count], base_layers[keep_count:]

        compacted_df = self._live_rows(table, to_compact)
        tombstone_dfs = [
            self._scan(table, layer, RETIRED) for layer in to_compact if layer.key
        ]
        if deletes_df is not None:
            compacted_df = join_on(
                compacted_df, deletes_df, deletes_df.columns, "left_anti"
            )
            tombstone_dfs.append(deletes_df)
        rows_df = change.rows.to(self._schema(table)).union(compacted_df)

        path = filesystem.join(version_path, table)
        rows_df.write.parquet(filesystem.join(path, ROWS))
        key_cols = tombstone_dfs[0].columns if tombstone_dfs and base_layers else []
        if key_cols:
            all_tombstones_df = reduce(DataFrame.unionByName, tombstone_dfs).distinct()
            all_tombstones_df.write.parquet(filesystem.join(path, RETIRED))
        return [
            *base_layers,
            Layer(
                version_path.rpartition("/")[2],
                filesystem.size(self.spark, path),
                key_cols,
            ),
        ]

    def _live_rows(self, table: str, layers: Sequence[Layer]) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, self._schema(table))

        def union_layers(subdir: str, indices: Sequence[int]) -> DataFrame:
            dfs = [
                self._scan(table, layers[i], subdir).withColumn("_at", F.lit(i))
                for i in indices
            ]
            return reduce(DataFrame.unionByName, dfs).alias(subdir)

        rows_df = union_layers(ROWS, range(len(layers)))
        tombstone_indices = [i for i, layer in enumerate(layers) if i and layer.key]
        if tombstone_indices:
            key_cols = layers[tombstone_indices[-1]].key
            keys_match = [
                F.col(f"{ROWS}.{name}").eqNullSafe(F.col(f"{RETIRED}.{name}"))
                for name in key_cols
            ]
            is_older = F.col(f"{ROWS}._at") < F.col(f"{RETIRED}._at")
            rows_df = rows_df.join(
                union_layers(RETIRED, tombstone_indices),
                [*keys_match, is_older],
                "left_anti",
            )
        return rows_df.drop("_at")

    def _scan(self, table: str, layer: Layer, subdir: str) -> DataFrame:
        schema = self._schema(table)
        if subdir == RETIRED:
            schema = StructType([schema[name] for name in layer.key])
        path = filesystem.join(self.folder, self.name, layer.edition, table, subdir)
        return self.spark.read.schema(schema).parquet(filesystem.escape_glob(path))

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(self.schemas[table])
