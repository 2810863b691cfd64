"""Resolve chains of linked nodes to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import zero_fill
from standpipe.operators.joins import join_on
from standpipe.workspace import stash


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node (``end``) and the number of ``hops`` to it.

    ``edges_df`` has one row per ``node`` with its ``next``. A chain terminates at a node that has
    a null ``next`` or no row. Both ``end`` and ``hops`` are null if the chain enters a cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its target's, doubling the
    distance covered, so a chain of a million edges takes twenty iterations. If an iteration
    resolves no new nodes, the remaining ones can never be resolved.
    """
    is_terminal = F.col("next").isNull()
    state_df = edges_df.select(
        "node",
        F.coalesce("next", "node").alias("at"),
        (~is_terminal).cast("bigint").alias("hops"),
        is_terminal.alias("done"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        state_df = stash(_jump_pointers(state_df))
        prev_count = unresolved_count
        unresolved_count = state_df.filter(~F.col("done")).count()
        if unresolved_count == prev_count:
            break
    is_resolved = F.col("done")
    return state_df.select(
        "node",
        F.when(is_resolved, F.col("at")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    targets_df = state_df.select(
        F.col("node").alias("at"), F.struct("at", "hops", "done").alias("there")
    )
    advanced_df = join_on(
        state_df.filter(~F.col("done")), targets_df, ["at"], "left"
    ).select(
        "node",
        F.coalesce("there.at", "at").alias("at"),
        (F.col("hops") + zero_fill(F.col("there.hops"))).alias("hops"),
        F.coalesce("there.done", F.lit(True)).alias("done"),
    )
    return state_df.filter("done").unionByName(advanced_df)
