"""Incremental Sainte-Lague apportionment implemented with DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.llm.rows import spill
from standpipe.operators.joins import join_on
from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups
from standpipe.workspace import get_partition_count


def apportion(parties: DataFrame, seats: int) -> DataFrame:
    """Allocate ``seats`` to each ``party`` in proportion to its ``votes``, capped at its ``limit``.

    Seats above a party's limit are redistributed among the others. Parties that win no seats are
    omitted.
    """
    capped_df = parties.select("party", F.col("limit").alias("seats")).limit(0)
    while True:
        allocation_df = apportion_sainte_lague(
            parties.select("party", "votes"), seats, max(seats, 1)
        )
        allocation_df = spill(join_on(allocation_df, parties, ["party"]))
        over_limit_df = allocation_df.filter(F.col("seats") > F.col("limit")).select(
            "party", "limit"
        )
        capped_seats = over_limit_df.agg(F.sum("limit")).first()[0]
        if capped_seats is None:
            return capped_df.union(allocation_df.select("party", "seats"))
        capped_df = capped_df.union(over_limit_df)
        seats = seats - capped_seats
        parties = spill(join_on(parties, over_limit_df, ["party"], "left_anti"))


def apportion_sainte_lague(
    parties: DataFrame, seats: int, seats_per_batch: int
) -> DataFrame:
    """Allocate ``seats`` by highest quotients: ``votes / 1``, ``votes / 3``, ``votes / 5``, etc.

    ``parties`` is a materialized DataFrame of ``party`` and ``votes``. Ties go to the party that
    sorts first. Each ``batch`` allocates the next ``seats_per_batch`` seats. Returns one row per
    batch and winning party, with its ``seats_before`` and the ``seats`` won in that batch.

    Seats are not enumerated. With n parties and h seats allocated, the final divisor lies between
    the exact divisors for h - n/2 and h + n/2 seats. Only quotients in that range are ranked,
    which is a few per party and batch regardless of the total seat count.
    """
    parties = parties.filter(F.col("votes") > 0)
    num_parties, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()
    batch_ids = F.sequence(
        F.lit(0).cast("bigint"), F.lit(max(seats - 1, 0) // seats_per_batch)
    )
    cumulative_seats = F.least((F.col("batch") + 1) * seats_per_batch, F.lit(seats))

    def get_rounded_quota(num_seats: Column) -> Column:
        return F.greatest(
            F.floor(F.col("votes") / F.lit(total_votes) * num_seats + 0.5), F.lit(0)
        )

    margin = num_parties / 2 + 1
    last_candidate_seat = F.greatest(
        get_rounded_quota(cumulative_seats + margin), F.col("sure") + 1
    )
    candidates_df = (
        parties.repartition(get_partition_count(parties.sparkSession), "party")
        .withColumn("batch", F.explode(batch_ids))
        .withColumn("sure", get_rounded_quota(cumulative_seats - margin))
        .withColumn(
            "seat", F.explode(F.sequence(F.col("sure") + 1, last_candidate_seat))
        )
        .withColumn("negated_quotient", -F.col("votes") / (2 * F.col("seat") - 1))
    )

    def allocate_seats(df: DataFrame, by_quotient: WindowOrder) -> DataFrame:
        guaranteed_seats = F.when(F.col("seat") == F.col("sure") + 1, F.col("sure"))
        df = by_quotient.overall(
            by_quotient.numbered(df, "rank"), "all_sure", F.sum(guaranteed_seats)
        )
        extra_seats = F.count_if(F.col("rank") <= cumulative_seats - F.col("all_sure"))
        return df.groupBy("batch", "party").agg(
            (F.max("sure") + extra_seats).alias("held")
        )

    cumulative_df = apply_to_ordered_groups(
        candidates_df, ["batch"], ["negated_quotient", "party"], allocate_seats
    )

    # Emit each row twice: a party's total after one batch is also its starting total for the next.
    exploded_df = cumulative_df.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    )
    seats_before = F.sum(F.col("held") * F.col("later"))
    return (
        exploded_df.groupBy((F.col("batch") + F.col("later")).alias("batch"), "party")
        .agg(
            seats_before.alias("seats_before"),
            (F.sum("held") - 2 * seats_before).alias("seats"),
        )
        .filter(F.col("seats") > 0)
    )
