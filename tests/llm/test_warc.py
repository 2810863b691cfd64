import base64
import gzip
import hashlib
from dataclasses import replace
from datetime import UTC, datetime
from http.client import parse_headers
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from standpipe.llm.queries import warc_round_trip
from standpipe.llm.warc import _read_records, _RecordWriter, open_archive, write_archive
from standpipe.storage import OpenFile
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_matches_named_sql,
    make_df,
    make_edge_case_pages,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import SimulatedCrash, simulate_shuffle_loss


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "crawl [é]")


@pytest.fixture
def one_file(spark, folder):
    pages = [(n, f"https://example.com/{n}", generate_text(n, 100)) for n in range(40)]
    return write_archive(make_df(spark, pages, PAGES_SCHEMA).coalesce(1), folder)


def read_records_sequentially(path: Path) -> list[tuple]:
    """Return each record's headers and content block by scanning the file without the index."""
    records = []
    with gzip.open(path) as stream:
        while version := stream.readline():
            headers = parse_headers(stream)
            records.append((headers, stream.read(int(headers["Content-Length"]))))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_matches_named_sql(
        warc_round_trip(spark, corpus_dir), corpus_dir, "warc_round_trip"
    )


@pytest.mark.parametrize(
    "min_revisit_bytes, referred", [(0, [3, 4, 4, 7, 7]), (8, [7, 7]), (12, [])]
)
def test_round_trip_preserves_pages(spark, folder, min_revisit_bytes, referred):
    write_archive(
        add_conflicting_columns(make_df(spark, make_edge_case_pages(), PAGES_SCHEMA)),
        folder,
        min_revisit_bytes,
    )
    pages = open_archive(spark, folder).read_pages()
    expected = [
        (*page[:2], (page[2] or "").encode(), None) for page in make_edge_case_pages()
    ]
    for _ in range(2):
        rows = pages.collect()
        assert_same_rows(
            [(r.page_id, r.url, bytes(r.payload), r.error) for r in rows], expected
        )
        assert (
            sorted(row.refers_to for row in rows if row.record_type == "revisit")
            == referred
        )
        simulate_shuffle_loss(spark)
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, [], PAGES_SCHEMA), folder)


def test_files_are_sequentially_readable_and_match_index(spark, folder):
    pages = make_df(spark, make_edge_case_pages(), PAGES_SCHEMA).coalesce(1)
    captured_at = datetime(2025, 1, 2, 12, tzinfo=UTC)
    index = write_archive(
        pages, folder, file_bytes=900, captured_at=captured_at
    ).index.collect()
    files = {
        path.name: read_records_sequentially(path)
        for path in Path(folder).glob("*.warc.gz")
    }
    assert files.keys() == {entry.file for entry in index} and len(files) >= 6
    assert {records[0][0]["WARC-Type"] for records in files.values()} == {"warcinfo"}

    records_by_id = {
        record[0]["WARC-Record-ID"]: record
        for records in files.values()
        for record in records
    }
    assert len(records_by_id) == len(make_edge_case_pages()) + len(files)
    for entry in index:
        headers, block = records_by_id[entry.record_id]
        compressed = Path(folder, entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert entry.record_id.encode() in gzip.decompress(compressed)
        assert headers.get_all("WARC-Type") == [entry.record_type]
        assert headers["WARC-Date"] == "2025-01-02T12:00:00Z"
        if entry.record_type == "revisit":
            assert block.partition(b"\r\n\r\n")[2] == b""
            original_headers, block = records_by_id[headers["WARC-Refers-To"]]
            assert (
                headers["WARC-Refers-To-Target-URI"]
                == original_headers["WARC-Target-URI"]
            )
        digest = base64.b32encode(
            hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
        ).decode()
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{digest}"
            == f"sha1:{entry.payload_digest}"
        )


@pytest.mark.parametrize(
    "max_gap_bytes, max_read_bytes, reads",
    [(0, 10**6, 3), (1000, 10**6, 2), (10**6, 10**6, 1), (0, 1, 6)],
)
def test_reads_of_nearby_records_are_coalesced(
    one_file, max_gap_bytes, max_read_bytes, reads
):
    entries = (
        one_file.index.filter("page_id in (3, 4, 5, 7, 30, 31)")
        .orderBy("offset")
        .toArrow()
    )
    archive_uri = Path(one_file.folder).as_uri()
    patcher = mock.patch.object(
        OpenFile, "read_at", autospec=True, side_effect=OpenFile.read_at
    )
    with patcher as read_spy:
        batches = list(
            _read_records(
                archive_uri, max_gap_bytes, max_read_bytes, entries.to_batches(2)
            )
        )
    expected = [(generate_text(n, 100).encode(),) for n in (3, 4, 5, 7, 30, 31)]
    assert rows_of(pa.Table.from_batches(batches), "payload") == expected
    assert read_spy.call_count == reads
    if max_gap_bytes == 0:
        bytes_read = sum(call.args[2] for call in read_spy.call_args_list)
        assert bytes_read == sum(entries["length"].to_pylist())


def test_revisit_resolves_payload_from_unselected_response(spark, folder):
    archive = replace(
        write_archive(make_df(spark, make_edge_case_pages(), PAGES_SCHEMA), folder),
        max_gap_bytes=0,
    )
    pages = archive.read_pages(archive.index.filter(F.col("url").endswith("/a")))
    assert rows_of(pages, "page_id", "payload", "refers_to") == [(1, b"<p>same</p>", 7)]
    assert archive.read_pages(archive.index.limit(0)).isEmpty()


def test_corruption_is_isolated_to_affected_records(one_file):
    entry = one_file.index.filter("page_id = 5").first()
    path = Path(one_file.folder, entry.file)
    # Deliberately corrupt the file by flipping one byte and truncating the end.
    content = bytearray(path.read_bytes()[:-10])
    content[entry.offset + entry.length // 2] ^= 0xFF
    path.write_bytes(content)
    pages = one_file.read_pages().collect()
    assert len(pages) == 40 and sorted(
        page.page_id for page in pages if page.error
    ) == [5, 39]
    assert all((page.payload is None) == bool(page.error) for page in pages)
    path.unlink()
    assert rows_of(one_file.read_pages(), "error") == [("missing",)] * 40


def test_task_retry_is_idempotent_and_crash_leaves_no_partial_file(tmp_path):
    def run_task(should_crash: bool) -> list[dict]:
        def generate_batches():
            page = {"url": None, "payload": b"text", "payload_sha256": b""}
            yield pa.RecordBatch.from_pylist([page | {"page_id": n} for n in range(5)])
            if should_crash:
                raise SimulatedCrash

        writer = _RecordWriter(
            tmp_path.as_uri(), "response", "2025-01-01T00:00:00Z", 700
        )
        with mock.patch.object(
            TaskContext, "get", **{"return_value.partitionId.return_value": 3}
        ):
            return pa.Table.from_batches(
                list(writer.write(generate_batches()))
            ).to_pylist()

    with pytest.raises(SimulatedCrash):
        run_task(should_crash=True)
    assert [len(read_records_sequentially(path)) for path in tmp_path.iterdir()] == [
        3,
        3,
    ]
    index = run_task(should_crash=False)
    assert run_task(should_crash=False) == index
    assert {path.name for path in tmp_path.iterdir()} == {
        entry["file"] for entry in index
    }


def test_hot_key_revisits_are_distributed_across_partitions(
    spark, as_if_large, configure, folder
):
    configure({"spark.sql.shuffle.partitions": "12"})
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    html_expr = "if(id % 10 = 0, string(id), 'Not found') AS html"
    crawl = spark.range(3000).selectExpr("id AS page_id", "'' AS url", html_expr)
    pages = write_archive(crawl, folder).read_pages().filter("refers_to = 2999")
    pages = pages.withColumn("task", F.spark_partition_id())
    partition_sizes = [count for _, count in pages.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 2699 and max(partition_sizes) < 2699 / 2
