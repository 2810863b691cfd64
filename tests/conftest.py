import os
from pathlib import Path

import pytest

from standpipe.operators.skew import GROUP_LIMIT_SETTING
from standpipe.session import build_session
from tests.support.builders import make_edge_case_tables, write_tables

# Force small inputs through the large-scale code paths: skewed groups, many partitions and
# no broadcast joins.
LARGE_SCALE_SETTINGS = {
    GROUP_LIMIT_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_DEFAULT_SETTINGS = LARGE_SCALE_SETTINGS | {
    "spark.sql.session.timeZone": "America/Lima",
    "spark.sql.shuffle.partitions": "3",
}

# The tests run thousands of tiny queries, too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:+IgnoreUnrecognizedVMOptions",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["typical", "odd"])
def dataset(request, data_root, odd_dir) -> tuple[str, dict]:
    """Provide typical data with default settings, then edge cases with non-default settings."""
    return (
        (odd_dir, NON_DEFAULT_SETTINGS)
        if request.param == "odd"
        else (str(data_root / "sf0.01"), {})
    )


@pytest.fixture
def data_dir(dataset, configure) -> str:
    folder, settings = dataset
    configure(settings)
    return folder
