"""Start streaming queries with a checkpoint, a trigger and a disk-backed RocksDB state store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from standpipe import filesystem
from standpipe.session import session_defaults
from standpipe.workspace import PARTITIONS_SETTING, scratch_scope, get_partition_count

CHECKPOINTS = "_checkpoints"

# State is unbounded without a watermark, so keep it off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(
    stream: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``output_dir/name`` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option(
        "path", filesystem.join(output_dir, name)
    )
    return _start(stream.sparkSession, writer, output_dir, name, interval)


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    interval: str | None,
    write_batch: Callable[[DataFrame, int], bool],
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch id.

    A batch may be replayed after a restart. If it is already stored, ``write_batch`` must skip it
    and return False. Intermediate tables are deleted after each batch, so the stream can run
    indefinitely.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            is_new = write_batch(batch, batch_id)
        if not is_new:
            # Force evaluation, since streaming state only advances when the batch is computed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, output_dir, name, interval)


def read_committed_rows(stream: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Read the rows of ``stream`` that ``append_to_table`` has committed so far."""
    path = filesystem.escape_glob(filesystem.join(output_dir, name))
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = filesystem.join(output_dir, CHECKPOINTS, name)
    # A query snapshots the session config when it starts.
    with session_defaults(
        spark, {**STATE_SETTINGS, PARTITIONS_SETTING: get_partition_count(spark)}
    ):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
