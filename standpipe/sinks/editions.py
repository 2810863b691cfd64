"""Maintenance of versioned outputs: checksum verification, rollback and retention.

Every committed manifest is retained under its number. A rollback recommits an earlier manifest
under the next number, so it is atomic like any other publish, copies no data, and can itself be
reverted. This module never deletes anything.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.sinks.publish import (
    VERSION_NAME_PATTERN,
    Manifest,
    commit_manifest,
    read_manifest,
)
from standpipe.sources.folders import flat_map_rows, list_tree
from standpipe.storage import UnusableFileError, join_under_root, reading
from standpipe.workspace import repartition_evenly

INTACT, ALTERED = "intact", "altered"
READ_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class VersionedOutput:
    """Manages the published versions of the output ``name`` in ``folder``."""

    spark: SparkSession
    folder: str
    name: str

    @property
    def address(self) -> str:
        """The root directory containing the manifest and all versions."""
        return filesystem.join(self.folder, self.name)

    def manifest(self, number: int | None = None) -> Manifest:
        """Return the manifest with the given number, or the current one by default."""
        manifest = read_manifest(self.spark, self.folder, self.name, number)
        if manifest is None:
            requested = "at all" if number is None else number
            raise FileNotFoundError(f"{self.address} has no edition {requested}")
        return manifest

    def verify(self, number: int | None = None) -> DataFrame:
        """Verify each ``file`` that has a checksum in the manifest and return its ``state``.

        The state is ``intact``, ``altered``, ``missing`` or ``unreadable``. Checksums are computed
        by the tasks that write the files, so corruption in transit to storage is also detected.
        """
        manifest = self.manifest(number)
        root_uri = filesystem.to_uri(self.spark, self.address)
        checksums = list(manifest.get("sha256", {}).items())
        files_df = self.spark.createDataFrame(checksums, "file string, sha256 string")
        verify = partial(_verify_version, root_uri, manifest["edition"])
        return flat_map_rows(
            repartition_evenly(files_df, "file"), ["file"], verify, "state string"
        )

    def roll_back(self, number: int | None = None) -> Manifest:
        """Restore an earlier version, provided it is still intact, and return the new manifest.

        Defaults to the version that was current before the active one was first published, so
        repeated rollbacks move progressively further back in history.
        """
        current = self.manifest()
        target = self.manifest(
            _get_original_version_number(current) - 1 if number is None else number
        )
        for version in sorted(_get_referenced_versions(target)):
            if not filesystem.exists(
                self.spark, filesystem.join(self.address, version)
            ):
                raise FileNotFoundError(f"{version} has expired from {self.address}")
        if "sha256" in target:
            invalid_df = self.verify(target["number"]).filter(F.col("state") != INTACT)
            if error := invalid_df.agg(
                F.min(F.concat_ws(" is ", "file", "state"))
            ).first()[0]:
                raise OSError(f"in {target['edition']}, {error}")
        restored = target | {"restores": _get_original_version_number(target)}
        return commit_manifest(self.spark, self.folder, self.name, restored, current)

    def retention(self, keep: int = 2) -> DataFrame:
        """Return each stored version (``edition``) with its ``files``, ``bytes`` and ``state``.

        The state is ``current`` if the current manifest references the version, including as a
        store layer, otherwise ``kept`` if one of the last ``keep`` manifests does. It is
        ``pending`` while a run could still commit it. All other versions are ``expired``: they are
        unreferenced and safe to delete.
        """
        if keep < 1:
            raise ValueError("keep must be positive")
        current = self.manifest()
        latest_number = current["number"]
        read = partial(read_manifest, self.spark, self.folder, self.name)
        recent = [
            read(number)
            for number in range(max(latest_number - keep + 1, 1), latest_number)
        ]

        version = F.col("edition")
        state = (
            F.when(version.isin(*_get_referenced_versions(current)), "current")
            .when(version.isin(*_get_referenced_versions(current, *recent)), "kept")
            .when(
                F.substring_index(version, "-", 1).cast("bigint") > latest_number,
                "pending",
            )
            .otherwise("expired")
        )
        version_from_path = F.regexp_extract(
            "file_name", rf"\A({VERSION_NAME_PATTERN})/", 1
        )
        return (
            list_tree(self.spark, self.address, hidden=True)
            .withColumn("edition", version_from_path)
            .filter(version != "")
            .groupBy("edition")
            .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
            .withColumn("state", state)
        )


def _get_original_version_number(manifest: Manifest) -> int:
    return manifest.get("restores", manifest["number"])


def _get_referenced_versions(*manifests: Manifest | None) -> set[str]:
    """Return the version names referenced in any field of the given manifests."""
    return set(re.findall(VERSION_NAME_PATTERN, json.dumps(manifests)))


def _verify_version(top: str, edition: str, expected: dict) -> Iterator[list[pa.Array]]:
    checksum = hashlib.sha256()
    try:
        with reading(join_under_root(top, f"{edition}/{expected['file']}")) as file:
            while block := file.read(READ_BYTES):
                checksum.update(block)
        state = INTACT if checksum.hexdigest() == expected["sha256"] else ALTERED
    except UnusableFileError as exc:
        state = str(exc)
    yield [pa.array([state])]
