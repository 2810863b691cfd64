"""Read and write CSV reports: folders of part files with headers, named to preserve row order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from standpipe import filesystem
from standpipe.sinks.csv_files import MAX_FILE_BYTES, WrittenFile, write_files
from standpipe.sinks.publish import new_edition

# By default, Spark trims whitespace, escapes quotes with a backslash and quotes empty strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """The layout of a report.

    Attributes:
        name: The report's subfolder within the output folder.
        headers: Maps the columns to write, in output order, to their CSV headers.
        order: The columns to sort by, descending if prefixed with ``-``. They need not be written.
    """

    name: str
    headers: Mapping[str, str]
    order: Sequence[str] = ()

    @classmethod
    def plain(cls, name: str, rows: DataFrame, order: Sequence[str] = ()) -> "Report":
        """Create a layout that writes all columns of ``rows``, using their names as headers."""
        return cls(name, {column: column for column in rows.columns}, order)

    def write(
        self, rows: DataFrame, path: str, max_file_bytes: int | None = None
    ) -> None:
        """Write one part file per task to a new folder, or use ``write_files`` if size-limited."""
        if max_file_bytes is not None:
            self.write_files(rows, path, self.name, max_file_bytes)
            return
        if self.order:
            rows = rows.orderBy(*self._sort_order())
        output_cols = [
            F.col(column).alias(header) for column, header in self.headers.items()
        ]
        rows.select(*output_cols).write.options(**CSV_OPTIONS).csv(path)

    def write_files(
        self,
        rows: DataFrame,
        folder: str,
        name: str,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> list[WrittenFile]:
        """Write ``name.csv`` to a folder, rolling over to numbered files to stay under the limit."""
        line = format_csv_line([F.col(column) for column in self.headers])
        order = self._sort_order() or list(self.headers)
        header = list(self.headers.values())
        return write_files(rows, line, header, order, folder, name, max_file_bytes)

    def publish(
        self, rows: DataFrame, folder: str, max_file_bytes: int | None = None
    ) -> None:
        """Publish the report to an output folder, superseding its previous edition."""
        with new_edition(rows.sparkSession, folder, self.name) as edition_dir:
            self.write(rows, edition_dir, max_file_bytes)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a report, restoring the original column names and their types from ``schema``."""
        fields = [
            StructField(header, schema[column].dataType)
            for column, header in self.headers.items()
        ]
        return read_csv(spark, path, StructType(fields)).toDF(*self.headers)

    def _sort_order(self) -> list[Column | str]:
        return [
            F.desc(name[1:]) if name.startswith("-") else name for name in self.order
        ]


def format_csv_line(columns: Sequence[Column]) -> Column:
    """Format columns as one record in this module's CSV dialect, without a line terminator."""
    options = {
        name: str(value) for name, value in CSV_OPTIONS.items() if name != "lineSep"
    }
    return F.to_csv(F.struct(*columns), options)


def write_listing(rows: DataFrame, path: str) -> None:
    """Write rows to CSV as is, without sorting. Used for side outputs such as rejected inputs."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def publish_listing(rows: DataFrame, folder: str, name: str) -> None:
    """Write rows like ``write_listing``, but publish them as a standalone output."""
    Report.plain(name, rows).publish(rows, folder)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read files in this module's CSV dialect. Each file is read sequentially by a single task."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST", maxColumns=len(schema) + 1
    )
    paths = [paths] if isinstance(paths, str) else paths
    return reader.csv([filesystem.escape_glob(path) for path in paths])


def read_cells(
    spark: SparkSession, paths: Sequence[str], num_columns: int
) -> DataFrame:
    """Read CSV files as ``num_columns`` string columns named ``cell_0``, ``cell_1`` and so on."""
    schema = StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(num_columns)]
    )
    return read_csv(spark, paths, schema)


def read_column(
    spark: SparkSession, paths: Sequence[str], num_columns: int, column_index: int
) -> DataFrame:
    """Read the CSV column at ``column_index`` as a string column named ``cell``."""
    return read_cells(spark, paths, num_columns).select(
        F.col(f"cell_{column_index}").alias("cell")
    )
