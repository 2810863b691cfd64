"""Verify that Spark can apply skew join optimization when most documents share a join key."""

import re
from unittest import mock

import pytest

from standpipe.llm import rows
from standpipe.llm.lm_scoring import score_documents, train_language_model
from standpipe.llm.repeats import remove_repeats
from standpipe.llm.simhash import near_duplicate_groups
from standpipe.workspace import stash
from tests.llm.support import make_df, generate_text
from tests.support.jobs import get_executed_plan

# Trigger skew join optimization at a few thousand rows, provided it needs no extra shuffle.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


def scored_by_joins(documents):
    return score_documents(documents, train_language_model(documents), head_items=1)


@pytest.mark.parametrize(
    "operator, hot_text, key",
    [
        (near_duplicate_groups, "page not found", "fingerprint"),
        (remove_repeats, "x" * 200, "digest"),
        (scored_by_joins, "a b", "item"),
    ],
    ids=["simhash", "repeats", "scoring"],
)
def test_skew_join_splits_hot_key(
    spark, as_if_large, configure, operator, hot_text, key
):
    configure(AGGRESSIVE_SKEW_SETTINGS)
    documents = make_df(
        spark, [(n, hot_text if n % 100 else generate_text(n, 3)) for n in range(4000)]
    )
    plans = []

    def capture_plan_and_stash(df):
        df.collect()
        plans.append(get_executed_plan(df))
        return stash(df)

    with mock.patch.object(rows, "stash", capture_plan_and_stash):
        capture_plan_and_stash(operator(documents))
    assert re.search(rf"Join\(skew=true\) \[{key}#", "\n".join(plans))
