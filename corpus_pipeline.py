"""Pipeline that turns raw documents into a cleaned, mixed and sharded training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return input rows unmodified, including any extra columns. Empty input produces
empty output. No stage truncates text, regardless of its length.

Usage: ``python corpus_pipeline.py --data tables --output shards``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from standpipe.llm.decontamination import drop_contaminated
from standpipe.llm.language import filter_by_language, train_language_identifier
from standpipe.llm.mixing import assign_cyclic_weights, mix_documents
from standpipe.llm.queries import SOURCE_WEIGHTS
from standpipe.llm.rows import spill
from standpipe.llm.sharding import assign_shards, write_shards
from standpipe.llm.simhash import drop_near_duplicates
from standpipe.llm.tables import read_corpus_table
from standpipe.session import build_session
from standpipe.workspace import release, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes the row from
    training. Duplicate rows count once in training and are kept or dropped together. A tie between
    languages does not cause a rejection.
    """
    return filter_by_language(docs, train_language_identifier(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null texts and texts without words form a single cluster, so one of them is kept. Null ids sort
    last, and ties are broken by the remaining columns.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Null and empty texts are kept.

    Only the text is compared, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words.

    Null is treated as its own source. Texts without words are dropped. Duplicate rows are counted
    separately and are all sampled the same number of times.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within it, overwriting columns of the same names.

    A null text counts as zero bytes, and a text over the size limit gets its own shard. Duplicate
    rows are assigned independently.
    """
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each result once the next is materialized."""
    return _through(STAGES, spark, sf_dir)


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write the shard files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    options = parser.parse_args(arguments)
    shards = write_shards(
        _through(STAGES[:-1], build_session(), options.data), options.output
    )
    print(f"{shards.count()} documents written")


def _through(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in stages:
        with scratch_scope() as scope:
            stage_df = stage(spark, docs, sf_dir)
            with scope.outside():
                stage_df = spill(stage_df)
        release(docs)
        docs = stage_df
    return docs


if __name__ == "__main__":
    main()
