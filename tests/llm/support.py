"""Small test corpora and helpers. All text is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from standpipe.sql import load_sql
from tests.support.compare import assert_same_rows, rows_of

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    """document id_hash text_hash piece offset anchor spans kept n_bytes found n_words
    fingerprint root first size draw end copy code slot prefix depth bytes rows shard row count
    bucket content label score lang_pred quality_score toxicity_score word n id term terms rank
    payload payload_sha256 leader file a.b""".split()
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze bé ñá"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column, empty and very long texts, ties, and duplicate rows and IDs.
    """
    shared_text = generate_text(1, 70)
    return [
        (
            1,
            f"{generate_text(2, 40)} {shared_text} {generate_text(3, 30)}",
            "en",
            "web",
        ),
        (2, f"{shared_text}. {generate_text(4, 50)}", "en", "web"),
        (3, None, "en", "web"),
        (4, "", None, "books"),
        (5, " \t\r\n", "de", None),
        (6, generate_text(5, 60), "de", "books"),
        (6, generate_text(5, 60), "de", "books"),
        (6, generate_text(6, 45), "de", "Zeitung"),
        (None, generate_text(7, 50), "en", None),
        (None, generate_text(5, 60).upper().replace(" ", "  "), None, "web"),
        (-7, generate_text(8, 40_000), "en", "web"),
        (8, "ab" * 400, "fr", "émission"),
        (9, "12 + 34 = 46 😀\x00", "fr", "web"),
        (10, "word", "en", "books"),
        (11, "wo rd", "en", "books"),
        (12, "w ord", "en", "books"),
        (None, None, None, None),
    ]


def make_edge_case_pages() -> list[tuple]:
    """Return edge-case page rows.

    Covers nulls in every column, empty and very long pages, duplicates, and WARC-like content.
    """
    return [
        (1, "https://example.com/a", "<p>same</p>"),
        (7, "https://example.com/ä b\r\nWARC-Type: x", "<p>same</p>"),
        (None, None, "<p>same</p>"),
        (2, "", None),
        (3, "about:blank", ""),
        (4, "https://example.com/twice", "é😀\x00"),
        (4, "https://example.com/twice", "é😀\x00"),
        (-5, "https://example.com/twice", "é😀\x00"),
        (-5, "https://example.com/twice", "é😀\x00"),
        (4, "https://example.com/long", generate_text(1, 200_000)),
        (
            None,
            "https://example.com/%41?q=: <1>",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        ),
    ]


def table(rows, schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from ``rows``, padding short rows with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def read_parquet_rows(folder, table_name: str, *columns: str) -> list[tuple]:
    return rows_of(pq.read_table(Path(folder, f"{table_name}.parquet")), *columns)


def assert_matches_named_sql(result_df, folder, query_name: str) -> None:
    assert_matches_sql_text(result_df, folder, load_sql(query_name))


def assert_matches_sql_text(result_df, folder, query: str) -> None:
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark", "pages"):
            conn.register(view, pq.read_table(Path(folder, f"{view}.parquet")))
        actual = result_df.toArrow()
        expected = conn.sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))
