"""Tests for listing, syncing, streaming and inventorying synthetic exports in subfolders."""

import errno
import os
from pathlib import Path
from unittest import mock

import pytest
from pyarrow.fs import LocalFileSystem

from standpipe import storage
from standpipe.cli import main
from standpipe.plans.intake.inventory import INVENTORY_TABLE, flag_duplicate_files
from standpipe.plans.store.folder_sync import sync_export_folder
from standpipe.sinks.publish import read_published
from standpipe.sources.exports import parse_exports
from standpipe.sources.folders import (
    LARGE_FILE_SETTING,
    SUBFOLDER_SETTING,
    load_contents,
    list_folder,
    list_tree,
    record_new_files,
)
from standpipe.sources.lookups import read_lookup_tables
from standpipe.sources.trees import found_in, walk
from standpipe.storage import UnusableFileError, StorageError
from standpipe.streaming.deliveries import (
    ARRIVED_EXPORTS,
    ingest_export_folder,
    rejected_parts_table,
)
from tests.support.builders import make_lookup_rows, write_files, write_tables
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import simulate_shuffle_loss, list_scratch_files


def make_export_csv(value: int) -> str:
    return f",GDP (MER)\n,Arden\n,\n,\n,\n,Base\n2020,{value}\n"


def write_tree(root: Path, files: dict[str, str]) -> str:
    for path, content in files.items():
        write_files((root / path).parent, {Path(path).name: content})
    return str(root)


@pytest.fixture
def nested(configure):
    configure({SUBFOLDER_SETTING: "true", "spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def lookups(spark, tmp_path):
    countries = make_lookup_rows([("Arden", None)], "old_name", "new_name")
    return read_lookup_tables(
        spark, write_tables(tmp_path / "tables", country_lookup=countries)
    )


def test_recursive_listing_is_opt_in_and_uses_relative_paths(
    spark, configure, tmp_path
):
    latin1_name = os.fsdecode(b"caf\xe9")
    included = [
        "a.csv",
        "2025/a.csv",
        "2025/05 [x]/_a.csv",
        "b.csv/%2F.csv",
        f"{latin1_name}/a.csv",
    ]
    excluded = [
        "2025/a.txt",
        "2025/a.csv._COPYING_",
        "_temporary/a.csv",
        "2025/.Trash/a.csv",
    ]
    folder = write_tree(
        tmp_path, {path: str(n) for n, path in enumerate(included + excluded)}
    )
    (tmp_path / "2025" / "loop").symlink_to(tmp_path)
    (tmp_path / "empty").mkdir()
    assert rows_of(list_folder(spark, folder, "*.csv"), "file_name") == [("a.csv",)]

    configure({SUBFOLDER_SETTING: "true"})
    listing_df = list_folder(spark, folder, "*.csv")
    simulate_shuffle_loss(spark)
    expected = [
        (path, b"%d" % n) for n, path in enumerate([*included[:-1], "caf\\xe9/a.csv"])
    ]
    assert_same_rows(
        rows_of(load_contents(listing_df), "file_name", "content"), expected
    )


def test_walk_distributes_same_depth_folders_across_all_tasks(spark, tmp_path):
    paths = [
        f"{month}/{day}/{n}.csv"
        for month in range(6)
        for day in range(20)
        for n in range(5)
    ]
    listing = walk(spark, write_tree(tmp_path, dict.fromkeys(paths, "")))
    listing = rows_of(listing.selectExpr("file_name", "input_file_name()"))
    assert sorted(path for path, _ in listing) == sorted(paths)
    assert len({part_file for _, part_file in listing}) == 8


def test_unlistable_subfolder_is_reported_as_unreadable(
    spark, nested, tmp_path, monkeypatch
):
    # The innermost folder's path exceeds the OS path length limit.
    root = tmp_path.joinpath(*["x" * 100] * ((3950 - len(str(tmp_path))) // 101))
    write_tree(root, {"open/a.csv": make_export_csv(1)})
    monkeypatch.chdir(root)
    os.mkdir("y" * 255)
    monkeypatch.undo()
    series_df, rejected_df = parse_exports(list_folder(spark, str(root), "*.csv"))
    assert rows_of(series_df, "file_name") == [("open/a.csv",)]
    assert rows_of(rejected_df, "file_name", "reason") == [
        ("y" * 255 + "/*.csv", "unreadable")
    ]


@pytest.mark.parametrize(
    "place, code, raised",
    [(b"", errno.EACCES, UnusableFileError), (b"sub", errno.EIO, StorageError)],
)
def test_listing_raises_on_inaccessible_root_or_transient_error(
    tmp_path, place, code, raised
):
    with mock.patch("os.scandir", side_effect=OSError(code, "no")), pytest.raises(
        raised
    ):
        list(found_in(tmp_path.as_uri(), place, "*"))


def test_listing_ignores_missing_subfolder_but_raises_on_missing_root(tmp_path):
    assert list(found_in(tmp_path.as_uri(), b"gone/too", "*")) == []
    with pytest.raises(StorageError):
        list(found_in((tmp_path / "gone").as_uri(), b"too", "*"))


def test_pyarrow_filesystem_is_listed_one_prefix_at_a_time(tmp_path):
    write_tree(tmp_path, {"in/2025/a é.csv": "1", "in/2025/05/b.csv": ""})
    with mock.patch.dict(
        storage._filesystem_cache, {"s3://b/": (LocalFileSystem(), str(tmp_path))}
    ):
        entries = sorted(row[1:] for row in found_in("s3a://b/in", b"2025", "*.csv"))
        assert entries == [("2025/05", None, True), ("2025/a é.csv", None, False)]
        assert (
            storage.status(storage.join_under_root("s3a://b/in", "2025/a é.csv")).size
            == 1
        )


def test_sync_retracts_facts_from_deleted_subfolder(spark, nested, lookups, tmp_path):
    files = {
        "04/a.csv": make_export_csv(1),
        "05/a.csv": make_export_csv(10),
        "06/a.csv": make_export_csv(100),
    }
    folder = write_tree(tmp_path / "in", files)
    scratch_before = list_scratch_files(spark)
    sync_export_folder(spark, folder, lookups, str(tmp_path))
    Path(folder, "05", "a.csv").unlink()
    Path(folder, "05").rmdir()
    result = sync_export_folder(spark, folder, lookups, str(tmp_path))
    assert (result.files_read, result.files_withdrawn) == (0, 1)
    totals = sorted(rows_of(result.after, "file_name", "value"))
    assert totals == [("04/a.csv", 1.0), ("06/a.csv", 101.0)]
    assert list_scratch_files(spark) <= scratch_before


def test_stream_continues_when_recorded_subfolder_is_deleted(
    spark, nested, lookups, tmp_path
):
    folder = write_tree(
        tmp_path / "in",
        {"04/a.csv": make_export_csv(1), "05/a.csv": make_export_csv(10)},
    )
    record_new_files(spark, folder, str(tmp_path / ARRIVED_EXPORTS))
    Path(folder, "04", "a.csv").unlink()
    Path(folder, "04").rmdir()
    facts_df = ingest_export_folder(spark, folder, lookups, str(tmp_path))
    assert rows_of(facts_df, "file_name", "value") == [("05/a.csv", 10.0)]
    rejected_df = rejected_parts_table(spark, str(tmp_path)).read()
    assert rows_of(rejected_df, "file_name", "reason") == [("04/a.csv", "missing")]


def test_duplicate_detection_compares_all_byte_ranges(
    spark, as_if_large, configure, tmp_path
):
    configure({LARGE_FILE_SETTING: "4"})
    files = dict.fromkeys(["a/edited", "a/first", "b/again", "b/c/again"], "0123456789")
    files |= {
        "end": "012345678!",
        "swapped": "4567012389",
        "empty": "",
        "b/empty": "",
        "lone": "1",
    }
    listing_df = list_tree(spark, write_tree(tmp_path, files))
    (tmp_path / "a" / "edited").write_text("0123456789 and more")
    (tmp_path / "lone").unlink()
    expected = dict.fromkeys(files, (None, None)) | {"a/edited": (None, "changed")}
    expected |= dict.fromkeys(["b/again", "b/c/again"], ("a/first", None))
    actual = rows_of(flag_duplicate_files(listing_df), "file_name", "copy_of", "error")
    assert_same_rows(actual, [(name, *outcome) for name, outcome in expected.items()])


def test_inventory_rolls_up_file_stats_to_root(spark, tmp_path):
    folder = write_tree(
        tmp_path / "in", {"a/1": "xyz", "b/c/2": "xyz", "b/3": "", "4": "xy"}
    )
    Path(folder, "b", "c", "dangling").symlink_to("nowhere")
    main(["inventory", folder, "--output", str(tmp_path)])
    expected = [
        ("", 0, 5, 8, 1, 1, 1, 3),
        ("a", 1, 1, 3, 0, 0, 0, 0),
        ("b", 1, 3, 3, 1, 1, 1, 3),
        ("b/c", 2, 2, 3, 0, 1, 1, 3),
    ]
    assert (
        sorted(rows_of(read_published(spark, str(tmp_path), INVENTORY_TABLE)))
        == expected
    )
