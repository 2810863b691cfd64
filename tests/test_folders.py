"""Test folder listing and reading with unusual file names, missing files and concurrent edits."""

import errno
import os
import tracemalloc
from pathlib import Path
from unittest import mock

import pytest
from pyarrow.fs import LocalFileSystem

from standpipe import storage
from standpipe.plans.intake.lookups import load_lookup_files
from standpipe.plans.intake.workbooks import scan_workbook_folder
from standpipe.sources import folders
from standpipe.sources.exports import parse_exports, scan_export_folder
from standpipe.sources.folders import load_contents, list_folder, iter_name_pages
from standpipe.sources.lookups import read_lookup_folder
from standpipe.storage import (
    AtomicFile,
    UnusableFileError,
    StorageError,
    join_location,
    reading,
    status,
)
from tests.support.builders import write_files, xlsx
from tests.support.compare import assert_same_rows, edition, read_report, rows_of

EXPORT_CSV = ",POP\n,Arden\n,\n,\n,\n,Base\n2020,1"
# Surrogate-escaped form of the Latin-1 file name "café", which is not valid UTF-8.
LATIN_1_NAME = os.fsdecode(b"caf\xe9")


def add_bad_entries(folder: str, suffix: str) -> str:
    """Add a dangling symlink, a symlink loop, a FIFO that blocks readers, and a subdirectory."""
    Path(folder, f"dangling{suffix}").symlink_to("nowhere")
    Path(folder, f"loop{suffix}").symlink_to(f"loop{suffix}")
    os.mkfifo(Path(folder, f"pipe{suffix}"))
    Path(folder, f"folder{suffix}").mkdir()
    return folder


def test_file_names_may_contain_arbitrary_bytes(spark, tmp_path):
    files = {
        f"{LATIN_1_NAME}.csv": "1",
        f"{LATIN_1_NAME}.txt": "2",
        "café.csv": "3",
        "a\n#?%2F.csv": "4",
    }
    records = scan_export_folder(spark, write_files(tmp_path, files))
    expected = [("caf\\xe9.csv", ["1"]), ("café.csv", ["3"]), ("a\n#?%2F.csv", ["4"])]
    assert_same_rows(rows_of(records, "file_name", "cells"), expected)


def test_unreadable_exports_are_reported_and_valid_exports_are_parsed(spark, tmp_path):
    files = dict.fromkeys(["good.csv", "gone.csv", "edited.csv"], EXPORT_CSV)
    listing = list_folder(spark, add_bad_entries(write_files(tmp_path, files), ".csv"))
    (tmp_path / "gone.csv").unlink()
    (tmp_path / "edited.csv").write_text(EXPORT_CSV + "0")
    series, unusable = parse_exports(listing)
    assert rows_of(series, "file_name") == [("good.csv",)]
    reasons = {
        "gone": "missing",
        "dangling": "missing",
        "loop": "unreadable",
        "edited": "changed",
    }
    expected = [
        (f"{name}.csv", "file", None, reason, 0) for name, reason in reasons.items()
    ]
    assert_same_rows(rows_of(unusable), expected)


def test_unreadable_workbooks_and_lookup_edits_are_reported(spark, tmp_path):
    expected = [["dangling", "missing"], ["loop", "unreadable"]]
    workbooks_dir = add_bad_entries(
        write_files(tmp_path / "books", {LATIN_1_NAME: xlsx({"A": [[1]]})}), ""
    )
    assert scan_workbook_folder(spark, workbooks_dir, str(tmp_path)).count() == 1
    assert sorted(read_report(edition(tmp_path, "unreadable_workbooks"))[1]) == expected

    edits_dir = add_bad_entries(
        write_files(tmp_path / "edits", {LATIN_1_NAME: "old_name,new_name\na"}), ""
    )
    assert load_lookup_files(spark, edits_dir, str(tmp_path)).count() == 1
    assert sorted(read_report(edition(tmp_path, "unknown_lookup_files"))[1]) == expected


def test_missing_lookup_file_raises(spark, tmp_path):
    with pytest.raises(OSError, match="dangling.csv is missing"):
        read_lookup_folder(spark, add_bad_entries(str(tmp_path), ".csv"))


def test_missing_folder_fails_job(spark, tmp_path):
    listing = list_folder(spark, write_files(tmp_path / "mount", {"a.csv": EXPORT_CSV}))
    (tmp_path / "mount").rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="StorageError"):
        load_contents(listing).collect()
    with pytest.raises(FileNotFoundError):
        list_folder(spark, str(tmp_path / "mount"))


@pytest.mark.parametrize(
    "code, raised",
    [
        (errno.EACCES, UnusableFileError),
        (errno.EIO, StorageError),
        (errno.ETIMEDOUT, StorageError),
    ],
)
def test_only_permanent_errors_mark_file_unusable(tmp_path, code, raised):
    with mock.patch("os.stat", side_effect=OSError(code, "no")), pytest.raises(raised):
        status(join_location(tmp_path.as_uri(), "a.csv"))


def test_listing_is_paginated_and_distributed_across_partitions(spark, tmp_path):
    names = [f"{number:0200d}.csv" for number in range(5000)]
    folder = write_files(tmp_path, dict.fromkeys(names, ""))
    with mock.patch.object(folders, "NAMES_PER_PAGE", 100):
        tracemalloc.start()
        page_sizes = [
            len(page) for page in iter_name_pages(tmp_path.as_uri(), "", "*.csv")
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert page_sizes == [100] * 50 and peak_bytes < sum(map(len, names)) / 5

    listing = rows_of(
        list_folder(spark, folder).selectExpr("file_name", "spark_partition_id()")
    )
    assert sorted(name for name, _ in listing) == names
    assert len({partition_id for _, partition_id in listing}) == 8


def test_pyarrow_object_store_behaves_like_mounted_filesystem(tmp_path):
    folder = "s3a://bucket/in%20here"
    (tmp_path / "in here").mkdir()
    bucket = LocalFileSystem(), str(tmp_path)
    with mock.patch.dict(storage._filesystem_cache, {"s3://bucket/": bucket}):
        with AtomicFile(folder) as published_file, AtomicFile(
            folder
        ) as unpublished_file:
            published_file.write(b"0123456789")
            unpublished_file.write(b"x")
            published_file.publish("a é.csv")
        (name,) = storage.iter_names(folder)
        location = join_location(folder, name)
        with reading(location, status(location).stamp) as file:
            assert (file.size, file.read_at(7, 5), file.read_at(12, 1)) == (
                10,
                b"789",
                b"",
            )
        with pytest.raises(UnusableFileError, match="changed"), reading(
            location, "another version"
        ):
            pass
        with pytest.raises(UnusableFileError, match="missing"), reading(
            join_location(folder, "b.csv")
        ):
            pass
        assert status(folder) is None
