import hashlib
import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.sinks import publish
from standpipe.sinks.csv_files import write_lines
from standpipe.sinks.csv_report import Report
from standpipe.sinks.merge_table import MergeTable
from standpipe.sinks.publish import (
    get_current_version_path,
    new_edition,
    publish_table,
    read_published,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, edition, read_report, rows_of
from tests.support.faults import SimulatedCrash, crash_on_call
from tests.support.jobs import recorded_plans

EDGE_CASE_STRINGS = [
    "a\rb",
    "a\r\nb",
    " a ",
    "#x",
    '"',
    '""',
    'a\\"b',
    "\\",
    "a,b",
    "é😀",
    "\t",
    "-",
]


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an output path that Spark's readers would interpret as a glob pattern."""
    return str(tmp_path / "out [v2]")


@pytest.mark.parametrize("max_file_bytes", [None, 50, 1000])
def test_report_round_trips_edge_case_strings(spark, folder, max_file_bytes):
    df = make_df(
        spark, list(enumerate([*EDGE_CASE_STRINGS, None])), "n int, text string"
    )
    report = Report("notes", {"text": 'A, "b"\n.c', "n": "No."}, ["n"])
    report.publish(df, folder, max_file_bytes)
    header, lines = read_report(edition(folder, "notes"))
    assert header == list(report.headers.values())
    assert [text for text, _ in lines] == [*EDGE_CASE_STRINGS, ""]
    reloaded_df = report.read(
        spark, get_current_version_path(spark, folder, "notes"), df.schema
    )
    assert_same_rows(rows_of(reloaded_df, "n", "text"), rows_of(df))


@pytest.mark.parametrize("max_file_bytes, files", [(None, 8), (694, 1), (693, 2)])
def test_report_is_sorted_across_files(
    spark, as_if_large, folder, max_file_bytes, files
):
    Report("ids", {"id": "Id"}, ["-id"]).publish(
        spark.range(200), folder, max_file_bytes
    )
    assert len(list(edition(folder, "ids").glob("*.csv"))) == files
    assert read_report(edition(folder, "ids"))[1] == [
        [str(n)] for n in reversed(range(200))
    ]


def test_single_large_row_does_not_inflate_file_count(spark, folder):
    def write_report(name: str, max_label_length: int):
        label = F.repeat(
            F.lit("x"), F.when(F.col("id") == 777, max_label_length).otherwise(20)
        )
        df = spark.range(2000).withColumn("label", label)
        return Report.plain(name, df, ["id"]).write_files(df, folder, name, 5000)

    uniform_files = write_report("even", 20)
    skewed_files = write_report("uneven", 4900)
    assert [file.name for file in uniform_files][:2] == [
        "even.csv",
        "even_0000000002.csv",
    ]
    assert len(uniform_files) == 11 and len(skewed_files) <= 14
    part_names = [f"uneven_{part:010d}.csv" for part in range(2, len(skewed_files) + 1)]
    assert [file.name for file in skewed_files] == ["uneven.csv", *part_names]
    sizes_on_disk = {
        path.name: path.stat().st_size for path in Path(folder).glob("[!.]*")
    }
    assert sizes_on_disk == {
        file.name: file.size for file in uniform_files + skewed_files
    }
    assert max(file.size for file in uniform_files + skewed_files) < 5000
    with pytest.raises(ValueError, match="does not fit"):
        write_report("impossible", 5000)
    with pytest.raises(FileExistsError):
        write_report("even", 20)


def test_file_names_sort_correctly_when_one_task_writes_over_1000_files(
    spark, configure, folder
):
    configure({"spark.sql.shuffle.partitions": "1"})
    files = Report("ids", {"id": "Id"}, ["id"]).write_files(
        spark.range(1000, 2020), folder, "n", 9
    )
    assert len(files) == 1020
    assert read_report(folder)[1] == [[str(n)] for n in range(1000, 2020)]


def test_tasks_write_deterministic_output_without_extra_files(
    spark, as_if_large, folder
):
    df = spark.range(300).select((F.col("id") % 2).alias("tied"), "id")
    with recorded_plans() as plans:
        files = Report.plain("ids", df, ["tied"]).write_files(df, folder, "n", 200)
    assert "MapInArrow" in plans[None][-1]
    assert sorted(path.name for path in Path(folder).iterdir()) == [
        file.name for file in files
    ]

    rerun_folder = str(Path(folder).with_name("again"))
    Report.plain("ids", df, ["tied"]).write_files(
        df.repartition(5), rerun_folder, "n", 200
    )
    for name, _, checksum in files:
        assert Path(folder, name).read_bytes() == Path(rerun_folder, name).read_bytes()
        assert hashlib.sha256(Path(folder, name).read_bytes()).hexdigest() == checksum


def test_failed_task_leaves_no_partial_file_and_can_be_retried(tmp_path):
    def generate_batches(should_fail: bool):
        yield pa.record_batch({"_file": [1, 1, 2], "_line": [b"a\n", b"b\n", b"c\n"]})
        assert not (should_fail and (tmp_path / "n_0000000002.csv").exists())
        if should_fail:
            raise SimulatedCrash
        yield pa.record_batch({"_file": [2], "_line": [b"d\n"]})

    def read_files() -> dict[str, str]:
        return {path.name: path.read_text() for path in tmp_path.iterdir()}

    with pytest.raises(SimulatedCrash):
        list(
            write_lines(
                generate_batches(should_fail=True), tmp_path.as_uri(), "n", "H\n"
            )
        )
    assert read_files() == {"n.csv": "H\na\nb\n"}
    for _ in range(2):
        written = list(
            write_lines(
                generate_batches(should_fail=False), tmp_path.as_uri(), "n", "H\n"
            )
        )
        assert [file[:2] for file in written] == [("n.csv", 6), ("n_0000000002.csv", 6)]
        assert read_files() == {"n.csv": "H\na\nb\n", "n_0000000002.csv": "H\nc\nd\n"}


def publish_pair(spark, folder: str, text: str) -> None:
    with new_edition(spark, folder, "pair", {"text": text}) as pending_path:
        for name in ("a.csv", "b.csv"):
            filesystem.write_text(spark, filesystem.join(pending_path, name), text)


def test_concurrent_reader_always_sees_a_complete_version(spark, folder):
    dataset_path, seen = Path(folder, "pair"), set()
    publish_pair(spark, folder, "0")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [publish_pair(spark, folder, str(n)) for n in range(1, 8)]
        )
        while not future.done():
            manifest = json.loads((dataset_path / "current.json").read_text())
            contents = {
                (dataset_path / manifest["edition"] / f"{name}.csv").read_text()
                for name in "ab"
            }
            assert (
                contents == {manifest["text"]}
                and (dataset_path / "current" / "b.csv").read_text()
            )
            seen |= contents
        future.result()
    assert len(seen) > 1 and (dataset_path / "current" / "a.csv").read_text() == "7"


@pytest.mark.parametrize(
    "owner, step, call, by_manifest",
    [
        (filesystem, "write_text", 2, "old"),
        (filesystem, "_write", 3, "old"),
        (filesystem, "_write", 4, "old"),
        (publish, "point_link", 1, "new"),
    ],
)
def test_crash_never_exposes_a_partial_version(
    spark, folder, owner, step, call, by_manifest
):
    def read_pair(version_path: Path) -> list[str]:
        return [(version_path / f"{name}.csv").read_text() for name in "ab"]

    publish_pair(spark, folder, "old")
    with pytest.raises(SimulatedCrash), crash_on_call(owner, step, call):
        publish_pair(spark, folder, "new")
    assert read_pair(edition(folder, "pair")) == [by_manifest] * 2
    assert read_pair(Path(folder, "pair", "current")) == ["old"] * 2
    publish_pair(spark, folder, "new")
    assert (
        read_pair(edition(folder, "pair"))
        == read_pair(Path(folder, "pair", "current"))
        == ["new"] * 2
    )


def test_manifest_is_replaced_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.editions.link./out"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    for text in ("old", "new"):
        publish_pair(spark, "viewfs://editions/out", text)
    assert (edition(tmp_path, "pair") / "a.csv").read_text() == "new"


def test_publish_fails_if_concurrent_run_publishes_first(spark, folder):
    with pytest.raises(RuntimeError, match="another run"), new_edition(
        spark, folder, "pair"
    ):
        publish_pair(spark, folder, "faster")
    assert (edition(folder, "pair") / "a.csv").read_text() == "faster"


def test_publish_does_not_affect_readers_of_previous_version(spark, folder):
    previous_df = publish_table(spark.range(50), folder, "ids")
    publish_table(spark.range(0), folder, "ids")
    assert (previous_df.count(), read_published(spark, folder, "ids").count()) == (
        50,
        0,
    )


def test_crash_before_manifest_update_keeps_previous_version_current(spark, folder):
    assert read_published(spark, folder, "ids") is None
    publish_table(spark.range(3), folder, "ids")
    with pytest.raises(SimulatedCrash), new_edition(
        spark, folder, "ids"
    ) as pending_path:
        spark.range(9).write.parquet(pending_path)
        raise SimulatedCrash
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "replace_text"):
        publish_table(spark.range(9), folder, "ids")
    assert read_published(spark, folder, "ids").count() == 3
    publish_table(spark.range(7), folder, "ids")
    assert read_published(spark, folder, "ids").count() == 7


@pytest.fixture
def counts(spark, folder):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    return MergeTable(spark, folder, "key string, n bigint", sum_by_key, max_commits=2)


def test_merge_is_idempotent_even_after_commits_expire(spark, counts):
    def merge_batches(*batch_ids):
        return [
            counts.merge(
                batch_id,
                make_df(spark, [(None, 1), (f"k{batch_id}", 1)], counts.schema),
            )
            for batch_id in batch_ids
        ]

    assert rows_of(counts.read()) == []
    assert merge_batches(0, 1, 1, 2, 0, 3) == [True, True, False, True, False, True]
    assert [(commit.since, commit.number) for commit in counts.commits()] == [
        (0, 2),
        (3, 3),
    ]
    for expired_path in sorted(Path(counts.folder).iterdir())[:2]:
        shutil.rmtree(expired_path)
    assert merge_batches(0, 1) == [False, False]
    assert_same_rows(
        rows_of(counts.read()), [(None, 4), *[(f"k{n}", 1) for n in range(4)]]
    )


def test_appended_batches_are_compacted_without_rewriting_a_large_table(spark, folder):
    table = MergeTable(spark, folder, "id bigint", max_commits=4)
    table.merge("large", spark.range(50, 100_000, numPartitions=1))
    for batch_id in range(12):
        table.merge(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert len(table.commits()) <= 4
    assert table.commits()[0].batch == "large"
    assert sorted(rows_of(table.read().filter("id < 50"))) == [(n,) for n in range(12)]


def test_uncommitted_merge_is_not_visible_to_readers(spark, counts):
    batch_df = make_df(spark, [("a", 1)], counts.schema)
    counts.merge("first", batch_df)
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "touch"):
        counts.merge("second", batch_df)
    assert rows_of(counts.read()) == [("a", 1)]
    counts.merge("second", batch_df)
    assert rows_of(counts.read()) == [("a", 2)]
