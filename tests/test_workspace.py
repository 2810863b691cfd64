from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from unittest import mock

import pytest

from standpipe.settings import Settings
from standpipe.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    resolve_output_folder,
    release,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
    stash,
    store,
)
from tests.support.faults import SimulatedCrash, list_scratch_files


def make_fake_session(master: str, conf: dict):
    spark_context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert resolve_output_folder(spark).startswith(checkpoint_dir)
    assert all(checkpoint_dir in path for path in stash(spark.range(3)).inputFiles())


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    existing_df = materialize(spark.range(1))
    scratch_before = list_scratch_files(spark)
    with pytest.raises(SimulatedCrash), scratch_scope():
        run_concurrently(
            spark, lambda: stash(existing_df), lambda: materialize(existing_df)
        )
        output_df = store(existing_df, str(tmp_path / "output"))
        assert list_scratch_files(spark) - scratch_before
        raise SimulatedCrash
    assert list_scratch_files(spark) <= scratch_before
    assert existing_df.count() == output_df.count() == 1


def test_inner_scope_cleans_up_first_and_can_create_table_in_outer_scope(spark):
    scratch_before = list_scratch_files(spark)
    with scratch_scope():
        with scratch_scope() as inner_scope:
            intermediate_df = materialize(spark.range(4, numPartitions=4))
            with inner_scope.outside():
                result_df = stash(intermediate_df.coalesce(1))
        assert (
            len(list_scratch_files(spark) - scratch_before) == 1
            and result_df.count() == 4
        )
    assert list_scratch_files(spark) <= scratch_before


def test_scratch_scope_preserves_tables_from_unrelated_threads(spark):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(int).result()
        with scratch_scope():
            other_thread_df = pool.submit(stash, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    scratch_before = list_scratch_files(spark)
    output_df = store(spark.range(3), str(tmp_path / "output"))
    for df in (stash(output_df), materialize(output_df), output_df):
        release(df)
    assert list_scratch_files(spark) <= scratch_before and output_df.count() == 3


def test_settings_reject_reversed_year_range():
    with pytest.raises(ValueError, match="backwards"):
        Settings(progress_years=(2030, 2020))
