"""Size-limited, class-balanced sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.rows import spill
from standpipe.llm.texts import Texts
from standpipe.operators.joins import with_group_aggregates

# Texts larger than this fraction of the sample's byte budget are considered last.
LONG_TEXT_SHARE = 1 / 64


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample's number of texts (``texts``) and total size (``text_bytes``)."""

    texts: int
    text_bytes: int
    seed: int = 0


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels, weighted by the inverse sampling rate of each class."""

    texts: Texts
    labels: np.ndarray
    weights: np.ndarray


def draw_sample(
    documents: DataFrame,
    label_col: str,
    limits: SampleLimits,
    labels: DataFrame | None = None,
) -> Sample:
    """Sample roughly the same number of texts per class, taking smaller classes in full.

    ``label_col`` is read from ``labels``, joined on ``doc_id``, or from ``documents`` if ``labels``
    is omitted. Rows with a null label are skipped, null text is treated as empty, and texts are
    deduplicated per label. Selection uses hashes and sizes, so only the selected texts are shuffled
    or collected.
    """
    text = F.coalesce("text", F.lit(""))
    text_hash = F.xxhash64(F.lit(limits.seed), text).alias("text_hash")
    size = F.octet_length(text).alias("size")
    if labels is None:
        labelled = documents.select(F.col(label_col).alias("label"), text_hash, size)
    else:
        labels = labels.select("doc_id", F.col(label_col).alias("label")).distinct()
        labelled = documents.select("doc_id", text_hash, size).join(labels, "doc_id")
    labelled = labelled.filter(F.col("label").isNotNull())
    candidates = spill(labelled.select("text_hash", "size", "label").distinct())

    # Approximate each text's random rank within its class; sorting on it interleaves the classes.
    approx_rank = (F.col("text_hash") / 2.0**64 + 0.5) * F.col("class_size")
    sample_pool = with_group_aggregates(candidates, ["label"], class_size=F.count("*"))
    sample_pool = sample_pool.filter(approx_rank <= 2 * limits.texts + 50)
    selected_rows = []
    remaining_bytes = limits.text_bytes
    ranked_rows = (
        sample_pool.orderBy(approx_rank, "text_hash", "label")
        .limit(limits.texts)
        .collect()
    )
    for row in sorted(
        ranked_rows, key=lambda row: row.size > LONG_TEXT_SHARE * limits.text_bytes
    ):
        if row.size <= remaining_bytes:
            selected_rows.append(row)
            remaining_bytes -= row.size

    hashes = pa.array([row.text_hash for row in selected_rows], pa.int64())
    selected_keys = F.broadcast(
        documents.sparkSession.createDataFrame(pa.table({"text_hash": hashes}))
    )
    sampled = documents.select(text_hash, text.alias("text")).join(
        selected_keys, "text_hash", "left_semi"
    )
    sampled = sampled.distinct().withColumn("text", F.make_valid_utf8("text")).toArrow()
    indices = pc.index_in(hashes, sampled["text_hash"].combine_chunks())

    classes = np.array([row.label for row in selected_rows])
    _, class_indices, sample_counts = np.unique(
        classes, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([row.class_size for row in selected_rows])
        / sample_counts[class_indices]
    )
    return Sample(
        Texts.of(sampled["text"].take(indices).combine_chunks()), classes, weights
    )
