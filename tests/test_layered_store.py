from random import Random

import pytest

from standpipe import filesystem
from standpipe.sinks.layered_store import LayeredStore, Replacement, Update
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import SimulatedCrash, crash_on_call
from tests.support.jobs import get_executed_plan

SCHEMA = "key string, n bigint"


@pytest.fixture
def opened(spark, tmp_path):
    schemas = {"a": SCHEMA, "b": SCHEMA}
    return lambda: LayeredStore(
        spark, str(tmp_path / "out [v2]"), "store", schemas, max_layers=3
    )


def test_updates_match_in_memory_model_without_rewriting_large_base_layer(
    spark, opened
):
    rng, keys = Random(1), ["x", "y", "z", None]
    expected = [(key, -1) for key in keys] + [(f"k{n}", n * n) for n in range(20_000)]
    store = opened().commit({"a": Replacement(make_df(spark, expected, SCHEMA))})
    (base_layer,) = store.layers("a")
    for step in range(7):
        new_rows, deleted_keys = [
            (key, step) for key in rng.sample(keys, 2)
        ], rng.sample(keys, 1)
        deletes_df = make_df(spark, [deleted_keys], "key string") if step % 3 else None
        store = store.commit(
            {"a": Update(make_df(spark, new_rows, SCHEMA), deletes_df)}
        )
        expected = [
            row for row in expected if deletes_df is None or row[0] not in deleted_keys
        ] + new_rows
        assert_same_rows(rows_of(store.read("a")), expected)
        assert len(store.layers("a")) <= 3 and store.layers("a")[0] == base_layer


def test_append_only_table_is_read_without_join(spark, opened):
    store = opened()
    df = make_df(spark, [("x", 1)], SCHEMA)
    assert not store.exists and rows_of(store.read("a")) == []
    for _ in range(4):
        store = store.commit({"a": Update(df)})
    assert store.read("a").count() == 4 and "Join" not in get_executed_plan(
        store.read("a")
    )


def test_multi_table_commits_are_atomic_with_snapshot_isolation(spark, opened):
    def make_replacements(value: int) -> dict:
        return dict.fromkeys("ab", Replacement(make_df(spark, [("x", value)], SCHEMA)))

    def read_snapshot(store: LayeredStore) -> tuple:
        return rows_of(store.read("a").union(store.read("b")), "n"), store.notes

    first_version = opened().commit(make_replacements(1), step=1)
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "size", call=2):
        first_version.commit(make_replacements(2), step=2)
    assert read_snapshot(opened()) == ([(1,), (1,)], {"step": 1})
    first_version.commit(make_replacements(3), step=3)
    assert read_snapshot(opened()) == ([(3,), (3,)], {"step": 3})
    assert read_snapshot(first_version) == ([(1,), (1,)], {"step": 1})
    with pytest.raises(RuntimeError, match="changed since"):
        first_version.commit(make_replacements(4))
