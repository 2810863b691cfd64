"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size blocks of words.

Each source is a stream that cycles through its documents in a seeded random order. The stream is
split into fixed-size blocks, so the seed determines each block's contents. Blocks are allocated to
sources by highest quotient, shard by shard, and each source fills its quota with its next blocks.
Every shard is therefore a proportional mix, and a source repeats words only after a full epoch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.llm.apportionment import apportion, apportion_sainte_lague
from standpipe.llm.rows import pack_documents, spill, unpack_documents
from standpipe.operators.joins import join_on
from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Unless a recipe overrides it, the block size is the largest, up to MAX_BLOCK_WORDS, that gives
# every source at least MIN_SOURCE_BLOCKS blocks. A shard defaults to about SHARD_WORDS words.
MAX_BLOCK_WORDS = 64
MIN_SOURCE_BLOCKS = 64
SHARD_WORDS = 1 << 23


@dataclass(frozen=True)
class Recipe:
    """Mixture settings: take ``share`` times the corpus word count, in at most ``max_epochs``."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    shard_blocks: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        counts = {self.max_epochs, self.block_words, self.shard_blocks} - {None}
        if self.share < 0 or min(counts) < 1:
            raise ValueError(
                "share must not be negative, and the counts must be positive"
            )

    def fitted_to(self, min_target: float) -> "Recipe":
        """Return a copy with unset sizes derived from the smallest positive source target."""
        default_block_words = min(
            max(int(min_target // MIN_SOURCE_BLOCKS), 1), MAX_BLOCK_WORDS
        )
        block_words = self.block_words or default_block_words
        shard_blocks = self.shard_blocks or math.ceil(SHARD_WORDS / block_words)
        return replace(self, block_words=block_words, shard_blocks=shard_blocks)


@dataclass(frozen=True)
class MixturePlan:
    """The source and document allocations of a mixture. All sizes are in words.

    ``awards``: the total number of ``blocks`` for each ``source`` that is allocated any.
    ``shares``: one row per document, with its ``doc_id``, ``source``, ``size``, shuffle key
    (``draw``), ``offset`` in the source's stream, ``source_size``, source ``target``, and the
    number of words ``taken`` from it.
    """

    recipe: Recipe
    awards: DataFrame
    shares: DataFrame

    @cached_property
    def quotas(self) -> DataFrame:
        """The ``first_block`` and number of ``blocks`` for each ``shard`` and ``source``.

        Sainte-Laguë is house-monotone: adding blocks never reduces an allocation. A source's quotas
        therefore sum to its total in ``awards``, and ``shares`` does not depend on them. Computing
        them takes a few rows per source and shard.
        """
        total_blocks = self.awards.agg(F.sum("blocks")).first()[0] or 0
        allocations = apportion_sainte_lague(
            self.awards.toDF("party", "votes"), total_blocks, self.recipe.shard_blocks
        )
        return spill(allocations.toDF("shard", "source", "first_block", "blocks"))

    def contents(self) -> DataFrame:
        """Return a data loader manifest of each ``block``, by ``shard`` and ``source``.

        Each row is a span of ``words`` in one ``doc_id``, starting at zero-based ``first_word``.
        """
        size = F.col("size")
        block_words = self.recipe.block_words
        doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
        doc_end = doc_start + F.least(size, F.col("taken") - F.col("epoch") * size)
        span_start = F.greatest(doc_start, F.col("block") * block_words)
        span_end = F.least(doc_end, (F.col("block") + 1) * block_words)
        spans = (
            self.shares.filter(F.col("taken") > 0)
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), _div(F.col("taken") - 1, size)))
            )
            .withColumn(
                "block",
                F.explode(
                    F.sequence(
                        _div(doc_start, block_words), _div(doc_end - 1, block_words)
                    )
                ),
            )
            .withColumns(
                {"first_word": span_start - doc_start, "words": span_end - span_start}
            )
        )
        block_ids = F.sequence(
            "first_block", F.col("first_block") + F.col("blocks") - 1
        )
        blocks = self.quotas.select(
            "shard", "source", F.explode(block_ids).alias("block")
        )
        sharded_spans = join_on(spans, blocks, ["source", "block"])
        return sharded_spans.select(
            "shard", "source", "block", "doc_id", "first_word", "words"
        )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame, by_name: WindowOrder) -> DataFrame:
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        return by_name.numbered(sources, "number").select(
            "source", weight.alias("weight")
        )

    sources = spill(documents.select("source", F.lit(0).alias("mix")).distinct())
    sources = sources.withColumn("unnamed", F.isnull("source"))
    return apply_to_ordered_groups(
        sources, ["mix"], ["unnamed", "source"], assign_weights
    )


def plan_mixture(
    documents: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> MixturePlan:
    """Compute how many words to sample from each document, based on its ``source``.

    ``weights`` has ``source`` and ``weight`` columns. Targets are proportional to weights, capped
    at ``max_epochs`` times the source's size, with the excess redistributed by weight. Targets are
    rounded to whole blocks using a common divisor that preserves the mixture's total size. At most
    one document per source is sampled a fractional number of times.

    Null is treated as a separate source. Sources without a positive weight are not sampled, and
    duplicate weights are summed. Null text has zero words, and long texts span multiple blocks.
    Duplicate rows are separate documents. Quotient ties go to the source that sorts first. Empty
    input returns an empty plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = spill(
        documents.select("doc_id", "source", _shuffle_key(recipe), size.alias("size"))
    )
    sources = spill(_compute_source_targets(doc_sizes, weights, recipe))

    target = F.col("target")
    limit = F.col("source_size") * recipe.max_epochs
    budget, min_target = (
        sources.filter(target > 0).agg(F.sum(target), F.min(target)).first()
    )
    recipe = recipe.fitted_to(round(min_target or 0))
    block_words = recipe.block_words
    # Round to whole words first, so floating-point error can't change how a half block rounds.
    total_blocks = (round(budget or 0) + block_words // 2) // block_words
    source_targets = sources.select(
        "source", target, _div(limit + block_words - 1, block_words)
    )
    allocations = apportion(
        source_targets.toDF("party", "votes", "limit"), total_blocks
    ).toDF("source", "blocks")

    allocated_words = F.least(F.coalesce("blocks", F.lit(0)) * block_words, limit)
    streams = join_on(sources, allocations, ["source"], "left").withColumn(
        "words", allocated_words
    )

    epoch_size = F.greatest("source_size", F.lit(1))
    full_epochs = _div(F.col("words"), epoch_size)
    partial_epoch_words = F.greatest(
        F.least(F.col("words") % epoch_size - F.col("offset"), "size"), F.lit(0)
    )
    sampled_words = full_epochs * F.col("size") + partial_epoch_words
    shares = _with_offsets(doc_sizes, streams).withColumn("taken", sampled_words)
    columns = [
        "doc_id",
        "source",
        "size",
        "draw",
        "offset",
        "source_size",
        "target",
        "taken",
    ]
    return MixturePlan(recipe, allocations, shares.select(*columns))


def mix_documents(
    documents: DataFrame, weights: DataFrame, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return each row unchanged, repeated as many times as ``plan_mixture`` samples it.

    Texts are never truncated: the document where a source's last block ends is included if at least
    half of it is sampled. Rows without words are dropped, and duplicate rows get the same number of
    copies. Only one cutoff per source is joined to the texts, so they aren't shuffled unless there
    are very many sources.
    """
    shares = plan_mixture(documents, weights, recipe).shares.filter(F.col("size") > 0)
    copies = F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")
    # Within a stream, the copy count decreases at most once, and only by one.
    cutoffs = shares.groupBy("source").agg(F.max(F.struct(copies, "draw")).alias("end"))
    nonempty_docs = pack_documents(
        documents.filter(F.col("text").rlike(WORD_PATTERN)),
        F.col("source"),
        _shuffle_key(recipe),
    )
    repeat_count = F.col("end.copies") - (F.col("draw") > F.col("end.draw")).cast("int")
    joined = join_on(nonempty_docs, spill(cutoffs), ["source"])
    return unpack_documents(
        joined.withColumn("copy", F.explode(F.array_repeat(F.lit(0), repeat_count)))
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _shuffle_key(recipe: Recipe) -> Column:
    return F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("draw")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and a ``target`` computed by water-filling.

    Sources saturate in order of limit / weight. Assuming that all sources before a given one are
    saturated yields a candidate number of words per unit weight for the rest. The largest candidate
    is the correct one, so the excess doesn't need to be redistributed iteratively.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.when(F.col("weight") > 0, F.nanvl("weight", F.lit(None)))
    limit = F.when(
        weight.isNotNull(), F.col("source_size") * recipe.max_epochs
    ).otherwise(0)
    sources = join_on(source_sizes, weights, ["source"], "left").withColumns(
        {"mix": F.lit(0), "weight": weight, "limit": limit, "full_at": limit / weight}
    )

    def assign_targets(df: DataFrame, by_saturation: WindowOrder) -> DataFrame:
        df = by_saturation.overall(df, "budget", F.sum("source_size"))
        df = by_saturation.overall(df, "all_weight", F.sum("weight"))
        df = by_saturation.running(df, "full_words", F.col("limit"), inclusive=False)
        df = by_saturation.running(df, "full_weight", F.col("weight"), inclusive=False)
        remaining_words = F.col("budget") * recipe.share - F.coalesce(
            "full_words", F.lit(0)
        )
        remaining_weight = F.col("all_weight") - F.coalesce("full_weight", F.lit(0))
        df = by_saturation.overall(
            df, "level", F.max(F.try_divide(remaining_words, remaining_weight))
        )
        target = F.least(
            F.col("limit").cast("double"), F.col("level") * F.col("weight")
        )
        return df.select("source", "source_size", target.alias("target"))

    return apply_to_ordered_groups(
        spill(sources), ["mix"], ["full_at", "source"], assign_targets
    )


def _with_offsets(doc_sizes: DataFrame, streams: DataFrame) -> DataFrame:
    """Join each document to its stream and add its word ``offset`` within that stream.

    Streams are bucketed by the leading bits of the shuffle key into about sqrt(row count) buckets.
    One window computes the cumulative sum across buckets, and another within each bucket.
    """
    bucket_bits = max(math.isqrt(doc_sizes.count()).bit_length(), 1)
    bucketed_docs = doc_sizes.withColumn(
        "slice", F.shiftright("draw", 64 - bucket_bits)
    )

    def sum_preceding_words(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    buckets = bucketed_docs.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source", "slice", sum_preceding_words(["source"], "slice").alias("start")
    )
    joined = join_on(
        bucketed_docs, join_on(buckets, streams, ["source"]), ["source", "slice"]
    )
    return joined.withColumn(
        "offset", F.col("start") + sum_preceding_words(["source", "slice"], "draw")
    )
