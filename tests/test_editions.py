"""Test edition verification, diffing, rollback and retention."""

import shutil
from pathlib import Path

import pytest

from standpipe import filesystem
from standpipe.cli import main
from standpipe.plans.dashboard.publication import PUBLICATION
from standpipe.plans.dashboard.revisions import edition_changes
from standpipe.sinks.csv_files import get_checksums
from standpipe.sinks.csv_report import Report
from standpipe.sinks.editions import VersionedOutput
from standpipe.sinks.layered_store import LayeredStore, Replacement, Update
from standpipe.sinks.publish import new_edition
from tests.support.builders import make_df
from tests.support.compare import edition, rows_of
from tests.support.faults import SimulatedCrash, crash_on_call


@pytest.fixture
def output(spark, configure, tmp_path) -> VersionedOutput:
    configure({"spark.sql.shuffle.partitions": "2"})
    return VersionedOutput(spark, str(tmp_path / "out [v2]"), PUBLICATION)


def publish_text(output: VersionedOutput, text: str) -> None:
    with new_edition(output.spark, output.folder, output.name) as pending_dir:
        filesystem.write_text(output.spark, filesystem.join(pending_dir, "a.txt"), text)


def publish_reports(output: VersionedOutput, **tables) -> Path:
    metadata = {"reports": {}, "sha256": {}}
    with new_edition(output.spark, output.folder, output.name, metadata) as pending_dir:
        for name, df in tables.items():
            files = Report.plain(name, df).write_files(df, pending_dir, name)
            file_names = [file.name for file in files]
            metadata["reports"][name] = {"files": file_names, "header": df.columns}
            metadata["sha256"] |= get_checksums(files)
    return Path(pending_dir)


def read_published_text(output: VersionedOutput) -> str:
    text = (edition(output.folder, output.name) / "a.txt").read_text()
    assert Path(output.address, "current", "a.txt").read_text() == text
    return text


def test_repeated_rollbacks_restore_older_editions_and_can_be_undone(output):
    for text in "abc":
        publish_text(output, text)
    assert (output.roll_back()["number"], read_published_text(output)) == (4, "b")
    assert (output.roll_back()["number"], read_published_text(output)) == (5, "a")
    with pytest.raises(FileNotFoundError, match="no edition 0"):
        output.roll_back()
    main(["rollback", output.name, "--output", output.folder, "--to", "3"])
    assert read_published_text(output) == "c"
    publish_text(output, "d")
    assert (output.roll_back()["restores"], read_published_text(output)) == (3, "c")


@pytest.mark.parametrize("call", [1, 2])
def test_failed_rollback_leaves_output_unchanged(output, call):
    for text in "ab":
        publish_text(output, text)
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "_write", call):
        output.roll_back()
    assert read_published_text(output) == "b"
    assert (output.roll_back()["number"], read_published_text(output)) == (3, "a")


def test_corruption_is_detected_and_blocks_rollback(spark, output):
    first_edition = publish_reports(
        output, a=spark.range(3), b=spark.range(3), empty=spark.range(0)
    )
    main(["verify", output.name, "--output", output.folder])
    publish_text(output, "second")
    # Simulate corruption by changing one value and deleting one file.
    (first_edition / "a.csv").write_text("id\n0\n1\n7\n")
    (first_edition / "b.csv").unlink()
    expected_states = {"a.csv": "altered", "b.csv": "missing", "empty.csv": "intact"}
    assert dict(rows_of(output.verify(1))) == expected_states
    with pytest.raises(OSError, match="a.csv is altered"):
        output.roll_back()
    shutil.rmtree(first_edition)
    with pytest.raises(FileNotFoundError, match="expired"):
        output.roll_back()
    assert read_published_text(output) == "second"


def test_store_is_readable_after_deleting_expired_editions(spark, output):
    def open_store() -> LayeredStore:
        return LayeredStore(
            spark, output.folder, output.name, dict.fromkeys("ab", "id bigint")
        )

    def simulate_failed_commit() -> None:
        with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "replace_text"):
            publish_text(output, "never committed")

    open_store().commit({"a": Update(spark.range(1, numPartitions=1))})
    simulate_failed_commit()
    for row_count in (2, 3, 4):
        open_store().commit({"b": Replacement(spark.range(row_count, numPartitions=1))})
    simulate_failed_commit()

    editions = sorted(output.retention(keep=2).collect())
    expected_states = ["current", "expired", "expired", "kept", "current", "pending"]
    assert [row.state for row in editions] == expected_states
    for row in editions:
        folder = Path(output.address, row.edition)
        sizes = [
            path.stat().st_size for path in folder.rglob("[!._]*") if path.is_file()
        ]
        assert (row.files, row.bytes) == (len(sizes), sum(sizes))
        if row.state == "expired":
            shutil.rmtree(folder)
    assert [open_store().read(table).count() for table in "ab"] == [1, 4]
    output.roll_back()
    assert [open_store().read(table).count() for table in "ab"] == [1, 3]


def test_edition_diff_compares_records_and_skips_identical_files(spark, output):
    old = [
        ("Arden", "1"),
        ("Bel,\nmar", "2"),
        ("Corvo", None),
        ("Corvo", None),
        ("Corvo", None),
    ]
    new = [("1", "Arden", None), ("2.5", "Bel,\nmar", None), (None, "Corvo", None)]
    for rows, schema in (
        (old, "c string, v string"),
        (new, "v string, c string, x int"),
    ):
        facts = make_df(spark, rows, schema)
        (
            publish_reports(output, facts=facts, years=spark.range(3)) / "years.csv"
        ).unlink()
    changes = edition_changes(spark, output.folder).orderBy("change").collect()
    assert list(map(tuple, changes)) == [
        ("facts", {"c": "Corvo"}, -2),
        ("facts", {"c": "Bel,\nmar", "v": "2"}, -1),
        ("facts", {"c": "Bel,\nmar", "v": "2.5"}, 1),
    ]
    assert edition_changes(spark, output.folder, 2, 2).isEmpty()
