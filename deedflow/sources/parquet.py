"""Tables backed by a single Parquet file or a plain folder of Parquet files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deedflow.sources import files
from deedflow.sources.footers import require_file_schemas, read_file_schema
from deedflow.sources.table import Table


class ParquetTable(Table):
    """An append-only table that any Parquet reader can open. Each file is validated once."""

    _reads_are_snapshots = True
    _checked_files: frozenset[str] = frozenset()

    def exists(self) -> bool:
        return files.has_data(self.spark, self.location)

    def stored_schema(self) -> StructType:
        input_files = files.get_input_files(self._unchecked())
        return (
            read_file_schema(self.spark, min(input_files))
            if input_files
            else self.schema
        )

    def _scan(self) -> DataFrame:
        df = self._unchecked()
        input_files = files.get_input_files(df)
        unchecked_files = (
            input_files - self._checked_files if self._is_checked else input_files
        )
        require_file_schemas(self.spark, unchecked_files, self.schema)
        self._checked_files = input_files
        return df

    def _unchecked(self) -> DataFrame:
        """Read the table's files with the declared schema, without validating them."""
        return self.spark.read.schema(self.schema).parquet(self.location)

    def _append(self, df: DataFrame) -> None:
        files.create_append_writer(df).parquet(self.location)
