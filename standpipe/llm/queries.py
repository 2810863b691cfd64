"""Queries that run each corpus operator on a data directory and return compact result rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.llm.decontamination import find_contamination
from standpipe.llm.exact_dedup import exact_duplicate_groups
from standpipe.llm.language import identify_language, train_language_identifier
from standpipe.llm.lm_scoring import score_documents, train_language_model
from standpipe.llm.mixing import assign_cyclic_weights, plan_mixture
from standpipe.llm.quality import score_quality, train_quality_model
from standpipe.llm.repeats import remove_repeats
from standpipe.llm.search import build_index, search
from standpipe.llm.sharding import assign_shards
from standpipe.llm.simhash import near_duplicate_groups
from standpipe.llm.tables import read_corpus_table
from standpipe.llm.toxicity import score_toxicity, train_toxicity_model
from standpipe.llm.warc import write_archive
from standpipe.workspace import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and a hash of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture."""
    documents = read_corpus_table(spark, data_dir)
    mixture = plan_mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return mixture.shares.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, of=7)
    scored = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir))


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's quality with a model trained on labels for 4/5 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(documents, train_quality_model(documents, labels))
    return _threshold_scores(scored, held_out, "quality_score", QUALITY_THRESHOLD)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assigned shard and that shard's size."""
    sharded = assign_shards(read_corpus_table(spark, data_dir))
    return sharded.select("doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes")


def toxicity_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's toxicity with a model trained on labels for 2/3 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, of=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return _threshold_scores(scored, held_out, "toxicity_score", TOXICITY_THRESHOLD)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, of=4)
    predicted = identify_language(
        documents, train_language_identifier(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    index = build_index(read_corpus_table(spark, data_dir))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with payload deduplication, then read them back."""
    archive = write_archive(
        read_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    return archive.read_pages().select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``of``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")


def _threshold_scores(
    scored: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
