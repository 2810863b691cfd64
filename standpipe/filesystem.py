"""File operations via the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import re
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# On these object stores an overwrite is atomic, whereas a rename is a copy followed by a delete.
OBJECT_STORE_SCHEMES = ("gs", "oss", "s3", "s3a", "s3n")


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat a path like ``out [v2]`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class TempFolder:
    """A temporary folder created by this application, deleted by ``remove`` or on exit."""

    def __init__(self, spark: SparkSession, made: str):
        self.path = made
        self._system, self._located = _resolve_hadoop_path(spark, made)
        self._system.deleteOnExit(self._located)

    @classmethod
    def inside(cls, spark: SparkSession, parent: str) -> Self:
        """Create a uniquely named temporary folder under ``parent``."""
        path = join(parent, f"stash-{uuid.uuid4().hex}")
        make_folder(spark, path)
        return cls(spark, path)

    @classmethod
    def checkpoint(cls, rows: DataFrame) -> tuple[DataFrame, Self]:
        """Checkpoint a DataFrame and take ownership of the folder Spark creates for it."""
        checkpointed_df = rows.checkpoint()
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df, cls(rows.sparkSession, checkpoint_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    _write(*_resolve_hadoop_path(spark, path), text)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write or replace a small text file, so readers never see partial content."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    scheme = fs.getUri().getScheme()
    temp_path = _resolve_hadoop_path(
        spark, join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    )[1]
    if scheme in OBJECT_STORE_SCHEMES:
        _write(fs, target_path, text, overwrite=True)
    elif scheme == "file":
        # Bypass LocalFileSystem: its checksum file can't be replaced atomically with the data file.
        raw_fs = fs.getRawFileSystem()
        _write(raw_fs, temp_path, text)
        if not raw_fs.rename(temp_path, target_path):
            raise OSError(f"could not replace {path}")
    else:
        _write(fs, temp_path, text)
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, target_path, rename_options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _write(fs, hadoop_path, text: str, overwrite: bool = False) -> None:
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
