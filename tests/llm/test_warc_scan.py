"""Tests for indexing WARC files by byte range, using synthetic crawls and corruption."""

import gzip
import hashlib
import io
from itertools import accumulate

from standpipe.llm.warc import MISSING_ORIGINAL_ERROR, open_archive, write_archive
from standpipe.llm.warc_records import digest
from standpipe.llm.warc_scan import GZIP_MAGIC, index_files, scan_range
from standpipe.sources.folders import LARGE_FILE_SETTING
from standpipe.storage import OpenFile
from tests.llm.support import PAGES_SCHEMA, make_df, make_edge_case_pages
from tests.support.builders import write_files
from tests.support.compare import assert_same_rows, rows_of

OK_RESPONSE = b"HTTP/1.1 200 OK\r\nserver:caf\xe9\r\n\r\n"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\nTransfer-Encoding: Chunked\n\n2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n"
)


def record(
    name: str, block: bytes = b"", kind: str = "response", **fields: str
) -> bytes:
    """Build a record in third-party crawler style: WARC 1.0 with mixed-case header names."""
    fields |= {"type": kind, "record_id": f"<urn:{name}>", "target_uri": f"<{name}>"}
    lines = [f"warc-{key.replace('_', '-')}:{value}" for key, value in fields.items()]
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def member(*args, **kwargs) -> bytes:
    """Wrap a record in an uncompressed gzip member so its payload appears verbatim in the file."""
    return gzip.compress(record(*args, **kwargs), compresslevel=0, mtime=0)


def test_scan_finds_each_record_once_for_any_split_size():
    members = [member(str(n), OK_RESPONSE + GZIP_MAGIC * n) for n in range(4)]
    content = b"".join(members)
    file = OpenFile("file:/crawl", io.BytesIO(content))
    expected = list(zip(accumulate(map(len, members), initial=0), map(len, members)))
    for length in range(1, len(content) + 2):
        rows = [
            row
            for start in range(0, file.size, length)
            for row in scan_range(file, start, length)
        ]
        assert [
            (row["offset"], row["length"]) for row in rows if "offset" in row
        ] == expected


def test_rebuilt_index_matches_written_index(spark, configure, tmp_path):
    configure({LARGE_FILE_SETTING: "30000"})
    crawl_dir = str(tmp_path / "crawl [é]")
    written_df = write_archive(
        make_df(spark, make_edge_case_pages(), PAGES_SCHEMA), crawl_dir
    ).index.drop("payload_sha256")
    archive, gaps_df = index_files(spark, crawl_dir, str(tmp_path / "rebuilt"))
    assert_same_rows(rows_of(archive.index, *written_df.columns), rows_of(written_df))
    assert gaps_df.isEmpty()


def test_reads_third_party_files_and_skips_corrupt_ranges(spark, configure, tmp_path):
    configure({LARGE_FILE_SETTING: "150"})
    shared_digest = f"sha1:{digest(b'same')}"
    first = member("first", OK_RESPONSE + b"same", payload_digest=shared_digest)
    hex_digest = f"SHA-1:{hashlib.sha1(b'same').hexdigest()}"
    intact_members = [
        member("request", b"GET / HTTP/1.1\r\n\r\n", "request"),
        member("chunks", CHUNKED_RESPONSE, payload_digest=f"sha1:{digest(b'abc')}"),
        member("download", OK_RESPONSE + 3 * member("inner", OK_RESPONSE)),
        member("by_id", OK_RESPONSE, "revisit", refers_to="<urn:first>"),
        member("by_digest", b"", "revisit", payload_digest=hex_digest),
        member("orphan", b"", "revisit", refers_to="<urn:elsewhere>"),
        member("forged", OK_RESPONSE + b"other", payload_digest=shared_digest),
    ]
    corrupt = member("hit", OK_RESPONSE + b"text").replace(b"text", b"test")
    after = member("after", OK_RESPONSE)
    files = {
        "a.warc.gz": b"".join(intact_members),
        "b.warc.gz": first + corrupt + after + corrupt[:40],
    }
    multi_record_member = gzip.compress(
        record("one", OK_RESPONSE) + record("two", OK_RESPONSE)
    )
    crawl_dir = write_files(tmp_path / "crawl", files)
    index_dir = str(tmp_path / "found")
    nested_files = {
        "copy.warc.gz": first,
        "whole.warc.gz": multi_record_member,
        "empty.warc.gz": b"",
    }
    write_files(tmp_path / "crawl" / "old", nested_files)
    (tmp_path / "crawl" / "lost.warc.gz").symlink_to("nowhere")

    expected_gaps = [
        ("b.warc.gz", len(first), len(corrupt), "damaged"),
        ("b.warc.gz", len(first + corrupt + after), 40, "damaged"),
        ("old/whole.warc.gz", 0, len(multi_record_member), "damaged"),
        ("lost.warc.gz", None, None, "missing"),
    ]
    assert_same_rows(
        rows_of(index_files(spark, crawl_dir, index_dir).gaps), expected_gaps
    )
    expected_pages = [
        *[(url, b"same", None) for url in ("first", "first", "by_id", "by_digest")],
        ("chunks", b"abc", None),
        ("download", 3 * member("inner", OK_RESPONSE), None),
        ("orphan", None, MISSING_ORIGINAL_ERROR),
        ("forged", None, "damaged: the payload doesn't match its digest"),
        ("after", b"", None),
    ]
    pages_df = open_archive(spark, crawl_dir, index_dir).read_pages()
    assert_same_rows(rows_of(pages_df, "url", "payload", "error"), expected_pages)


def test_empty_directory_produces_empty_index(spark, tmp_path):
    archive, gaps_df = index_files(
        spark, write_files(tmp_path / "crawl", {}), str(tmp_path)
    )
    assert archive.index.isEmpty() and gaps_df.isEmpty()
