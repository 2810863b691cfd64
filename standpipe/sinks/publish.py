"""Atomic publishing of versioned outputs, so readers never see a partial write.

Each version (edition) is written directly to its final location, ``folder/name/<edition>``, and
committed by atomically replacing the manifest ``folder/name/current.json`` with one that points to
it. The manifest path is the output's stable entry point: it resolves to a complete version no
matter when a run is interrupted, and readers of the previous version are unaffected.

For tools that can't read a manifest, mounted filesystems also get the symlink
``folder/name/current``, which is updated atomically right after the manifest.

Before a manifest is replaced, it is archived as ``folder/name/history/<number>.json``.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from standpipe import filesystem
from standpipe.storage import point_link
from standpipe.workspace import store

MANIFEST_FILE = "current.json"
CURRENT_LINK = "current"
HISTORY_DIR = "history"
VERSION_NAME_PATTERN = "[0-9]{10}-[0-9a-f]{12}"

Manifest = dict[str, Any]


@contextmanager
def new_edition(
    spark: SparkSession,
    folder: str,
    name: str,
    details: Mapping[str, Any] | None = None,
) -> Iterator[str]:
    """Yield the path for a new version and commit it if the block exits without an error.

    ``details`` is copied into the manifest at commit time. An output supports one writer at a
    time: a run that detects a concurrent commit fails rather than overwriting it.
    """
    previous = read_manifest(spark, folder, name)
    version = f"{_next_manifest_number(previous):010d}-{uuid.uuid4().hex[:12]}"
    yield filesystem.join(folder, name, version)
    commit_manifest(
        spark, folder, name, {**(details or {}), "edition": version}, previous
    )


def commit_manifest(
    spark: SparkSession,
    folder: str,
    name: str,
    manifest: Manifest,
    previous: Manifest | None,
) -> Manifest:
    """Commit a manifest under the next number, failing if ``previous`` is no longer current."""
    output_dir = filesystem.join(folder, name)
    if read_manifest(spark, folder, name) != previous:
        raise RuntimeError(f"another run has published {output_dir} in the meantime")
    if previous:
        _write(spark, _get_history_path(output_dir, previous["number"]), previous)
    manifest = manifest | {"number": _next_manifest_number(previous)}
    _write(spark, filesystem.join(output_dir, MANIFEST_FILE), manifest)
    point_link(filesystem.to_uri(spark, output_dir), CURRENT_LINK, manifest["edition"])
    return manifest


def read_manifest(
    spark: SparkSession, folder: str, name: str, number: int | None = None
) -> Manifest | None:
    """Return manifest ``number`` (the current one by default), or None if it doesn't exist."""
    output_dir = filesystem.join(folder, name)
    current = _read_manifest_file(spark, filesystem.join(output_dir, MANIFEST_FILE))
    if current is None or number in (None, current["number"]):
        return current
    return _read_manifest_file(spark, _get_history_path(output_dir, number))


def get_current_version_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the current version, or None if nothing has been published."""
    manifest = read_manifest(spark, folder, name)
    return filesystem.join(folder, name, manifest["edition"]) if manifest else None


def publish_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``rows`` as a new version of a Parquet table and return the stored table."""
    with new_edition(rows.sparkSession, folder, name) as version_path:
        return store(rows, version_path)


def read_published(
    spark: SparkSession, folder: str, name: str, *inside: str
) -> DataFrame | None:
    """Read the current version, or its subpath ``inside``, as Parquet; None if unpublished."""
    version_path = get_current_version_path(spark, folder, name)
    if version_path is None:
        return None
    return spark.read.parquet(
        filesystem.escape_glob(filesystem.join(version_path, *inside))
    )


def _next_manifest_number(previous: Manifest | None) -> int:
    return previous["number"] + 1 if previous else 1


def _get_history_path(output_dir: str, number: int) -> str:
    return filesystem.join(output_dir, HISTORY_DIR, f"{number:010d}.json")


def _read_manifest_file(spark: SparkSession, path: str) -> Manifest | None:
    return (
        json.loads(filesystem.read_text(spark, path))
        if filesystem.exists(spark, path)
        else None
    )


def _write(spark: SparkSession, path: str, manifest: Manifest) -> None:
    filesystem.replace_text(spark, path, json.dumps(manifest, indent=1, sort_keys=True))
