"""Corpus tables, each stored as ``<name>.parquet`` in a data directory.

* ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``.
* ``benchmark``: the ``item_id`` and ``text`` of test items that must be excluded from training.
* ``labels``: ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values.
* ``pages``: the ``page_id``, ``url`` and ``html`` of web pages.
"""

from pyspark.sql import DataFrame, SparkSession

from standpipe import filesystem


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))
