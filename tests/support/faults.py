"""Fault injection helpers that simulate job crashes and executor data loss."""

import itertools
from pathlib import Path
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_on_call(target, name: str, call: int = 1):
    """Patch ``target.name`` so call number ``call`` raises ``SimulatedCrash`` without running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)


def list_scratch_files(spark) -> set[Path]:
    """Return the part files of all existing intermediate tables."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {
        *checkpoint_dir.glob("stash-*/**/part-*"),
        *checkpoint_dir.glob("*/rdd-*/part-*"),
    }


def simulate_shuffle_loss(spark) -> None:
    """Unregister all shuffle outputs, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
