import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import NON_DEFAULT_SETTINGS
from tests.llm.support import (
    PAGES_SCHEMA,
    make_edge_case_pages,
    make_edge_case_rows,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpora(tmp_path_factory, data_root) -> dict[str, str]:
    def write_corpus(name, documents, benchmark, labels, pages) -> str:
        folder = tmp_path_factory.mktemp(name)
        pq.write_table(table(documents), folder / "documents.parquet")
        pq.write_table(table(benchmark, BENCHMARK_SCHEMA), folder / "benchmark.parquet")
        pq.write_table(table(labels, LABELS_SCHEMA), folder / "labels.parquet")
        pq.write_table(table(pages, PAGES_SCHEMA), folder / "pages.parquet")
        return str(folder)

    items = [
        (10, generate_text(2, 14)),
        (9, generate_text(2, 12).upper()),
        (9, "34, 46!"),
    ]
    items += [(None, "word"), (3, None)]
    labels = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (6, 0, None),
        (6, 1, 1),
        (None, 1, 1),
        (99, 0, 0),
    ]
    return {
        "typical": str(data_root / "sf0.001"),
        "odd": write_corpus(
            "odd_corpus", make_edge_case_rows(), items, labels, make_edge_case_pages()
        ),
        "empty": write_corpus("empty_corpus", [], [], [], []),
    }


@pytest.fixture(params=["typical", "odd", "empty"])
def corpus_dir(request, corpora, configure) -> str:
    """Return the path to the typical, edge-case (with non-default settings) or empty corpus."""
    configure(NON_DEFAULT_SETTINGS if request.param == "odd" else {})
    return corpora[request.param]
