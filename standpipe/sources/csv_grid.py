"""Parse headerless CSV files into grids of cells.

Spark's CSV reader assumes one column count for all files and provides no row numbers. These files
vary in width and have a positional layout, so they are parsed with Spark string functions instead.
Large files in a directory are first split into fragments in parallel, which yields the same cells.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.functions.arrays import evaluate_once
from standpipe.functions.text import null_if_token
from standpipe.sources.csv_ranges import split_files
from standpipe.sources.folders import (
    load_contents,
    is_listing,
    get_large_file_threshold,
    get_passthrough_columns,
    split_by_size,
)
from standpipe.workspace import get_partition_count

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
CELL_PATTERN = r'(?:[^",]++|"[^"]*+"?)*+'
QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"?'
BYTE_ORDER_MARK_PATTERN = r"\A\x{FEFF}"

# Files with a record over LONG_RECORD_BYTES are split into chunks of COLUMNS_PER_CHUNK columns.
LONG_RECORD_BYTES = 4_096
COLUMNS_PER_CHUNK = 128
# Column chunks of large files are further split into row chunks of this many records.
RECORDS_PER_CHUNK = 256


class CsvFiles(NamedTuple):
    """Files read in full (``whole``) and the fragments of any large files (``pieces``).

    An unreadable file appears in ``whole`` with empty content and an ``error``.
    """

    whole: DataFrame
    pieces: DataFrame | None


def open_csv_files(files_df: DataFrame, fragment_width: int | None = None) -> CsvFiles:
    """Read each small file in a single task and split large files across multiple tasks."""
    threshold = get_large_file_threshold(files_df.sparkSession)
    small_df, large_df = (
        split_by_size(files_df, threshold) if is_listing(files_df) else (files_df, None)
    )
    if large_df is None:
        return CsvFiles(load_contents(small_df), None)
    fragments_df, empty_or_failed_df = split_files(large_df, threshold, fragment_width)
    return CsvFiles(
        load_contents(small_df).unionByName(
            empty_or_failed_df.withColumn("content", F.lit(b""))
        ),
        fragments_df,
    )


def split_records(content: Column) -> Column:
    """Split file content into records, preserving quoted line breaks and skipping empty lines."""
    text = F.regexp_replace(content.cast("string"), BYTE_ORDER_MARK_PATTERN, "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def cells_of(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells. Empty cells become null."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})"), 1
    )
    cells = F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )
    return F.transform(cells, lambda cell: null_if_token(cell, ""))


def parse_numbered_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record with passthrough columns, a zero-based ``row_no`` and ``cells``."""
    whole_files_df, fragments_df = open_csv_files(files_df)
    numbered_records = F.posexplode(split_records(F.col("content"))).alias(
        "row_no", "record"
    )
    records_df = whole_files_df.select(
        *get_passthrough_columns(files_df), numbered_records
    )
    partitioned_df = records_df.repartition(
        get_partition_count(files_df.sparkSession), "file_name", "row_no"
    )
    if fragments_df is not None:
        partitioned_df = partitioned_df.unionByName(
            reassemble_records(fragments_df).select(*partitioned_df.columns)
        )
    return partitioned_df.withColumn("cells", cells_of(F.col("record"))).drop("record")


def reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble each ``record`` from its fragments, shuffling only records that were split."""
    complete_df = (
        fragments_df.filter("is_whole")
        .drop("is_whole", "col_no")
        .withColumnRenamed("text", "record")
    )
    return complete_df.unionByName(
        _concat_fragments(fragments_df.filter(~F.col("is_whole")))
    )


def build_grid_chunks(files_df: DataFrame, header_count: int) -> DataFrame:
    """Split each file into one or more column chunks, distributed across the cluster.

    A chunk's ``grid`` holds the file's records as arrays of cells: column 0 followed by the chunk's
    own columns. For ``n >= 1``, cell ``n`` therefore maps to file column ``offset + n``.

    A chunk of a large file holds only the first ``header_count`` records and one range of data
    records; ``skipped`` is the number of data records before that range. An unreadable file
    produces a single empty chunk with an ``error``.
    """
    whole_files_df, fragments_df = open_csv_files(files_df, COLUMNS_PER_CHUNK)
    chunks_df = _chunk_whole_files(whole_files_df)
    if fragments_df is not None:
        large_file_chunks_df = _chunk_fragments(
            fragments_df, get_passthrough_columns(files_df), header_count
        )
        chunks_df = chunks_df.unionByName(
            large_file_chunks_df, allowMissingColumns=True
        )
    return chunks_df.select(
        *get_passthrough_columns(files_df),
        "error",
        "skipped",
        (F.col("strip_no") * COLUMNS_PER_CHUNK).alias("offset"),
        evaluate_once(F.transform("strip", cells_of)).alias("grid"),
    )


def _chunk_whole_files(files_df: DataFrame) -> DataFrame:
    """Split fully loaded files into column chunks and repartition by chunk.

    The reading task only finds chunk boundaries. Cell parsing and all downstream work run after the
    shuffle, so even a single very wide file is processed in parallel.
    """
    max_record_bytes = F.array_max(
        F.transform("records", lambda record: F.octet_length(record))
    )
    record_chunks = F.when(
        max_record_bytes > LONG_RECORD_BYTES,
        F.transform("records", _split_record_into_chunks),
    )

    def build_chunk(index: Column) -> Column:
        return F.transform(
            "pieces", lambda parts: F.concat_ws("", parts[0], F.get(parts, index))
        )

    max_parts = F.array_max(F.transform("pieces", lambda parts: F.size(parts)))
    column_chunks = F.transform(F.sequence(F.lit(1), max_parts - 1), build_chunk)
    chunks = F.when(max_parts > 1, column_chunks).otherwise(F.array("records"))
    metadata_cols = [name for name in files_df.columns if name != "content"]
    return (
        files_df.select(
            *metadata_cols,
            evaluate_once(split_records(F.col("content"))).alias("records"),
        )
        .withColumn("pieces", evaluate_once(record_chunks))
        .select(*metadata_cols, F.posexplode(chunks).alias("strip_no", "strip"))
        .repartition(
            get_partition_count(files_df.sparkSession), "file_name", "strip_no"
        )
        .withColumn("skipped", F.lit(0))
    )


def _chunk_fragments(
    fragments_df: DataFrame, passthrough_cols: list[str], header_count: int
) -> DataFrame:
    """Group fragments into chunks by column and row range.

    Column 0 is replicated to every column chunk and the headers to every row chunk. All other
    fragments belong to exactly one chunk.
    """

    def assign_chunks(
        position_col: str, last_position: Column, shared_count: int, chunk_size: int
    ) -> Column:
        def get_chunk_index(position: Column) -> Column:
            return F.floor(
                F.greatest(position - shared_count, F.lit(0)) / chunk_size
            ).cast("int")

        all_indices = F.when(
            F.col(position_col) < shared_count,
            F.sequence(F.lit(0), get_chunk_index(last_position)),
        )
        return F.explode(
            all_indices.otherwise(F.array(get_chunk_index(F.col(position_col))))
        )

    chunk_keys = ["location", "strip_no", "band"]
    partitioned_df = (
        fragments_df.withColumn(
            "strip_no",
            assign_chunks("col_no", F.col("last_column"), 1, COLUMNS_PER_CHUNK),
        )
        .withColumn(
            "band",
            assign_chunks(
                "row_no", F.col("records") - 1, header_count, RECORDS_PER_CHUNK
            ),
        )
        .drop("records", "last_column")
        .repartition(get_partition_count(fragments_df.sparkSession), *chunk_keys)
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("row_no", "record")))
    return (
        _concat_fragments(partitioned_df)
        .groupBy(*passthrough_cols, *chunk_keys)
        .agg(sorted_records["record"].alias("strip"))
        .select(
            *passthrough_cols,
            "strip_no",
            "strip",
            (F.col("band") * RECORDS_PER_CHUNK).alias("skipped"),
        )
    )


def _concat_fragments(fragments_df: DataFrame) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct("col_no", "text")))
    by_record = fragments_df.groupBy(
        *fragments_df.drop("col_no", "text", "is_whole").columns
    )
    return by_record.agg(F.array_join(sorted_fragments["text"], "").alias("record"))


def _split_record_into_chunks(record: Column) -> Column:
    """Return the text of column 0, then the text of each column chunk with its leading comma."""
    first_cell = F.regexp_extract(record, rf"\A{CELL_PATTERN}", 0)
    remainder = F.substr(record, F.length(first_cell) + 1)
    chunk_pattern = f"(?:,{CELL_PATTERN}){{1,{COLUMNS_PER_CHUNK}}}+"
    return F.concat(
        F.array(first_cell), F.regexp_extract_all(remainder, F.lit(chunk_pattern), 0)
    )


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(cell, QUOTED_PATTERN, "$1")
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
