"""Base classes for tables, independent of the storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from deedflow.schemas import require_schema
from deedflow.session import create_local_df
from deedflow.sources import files
from deedflow.sources.scratch import stage

FILE_PATH_COLUMN = "_file"


class Table(ABC):
    """A stored table whose declared schema is enforced on read and write.

    A table supports one writer at a time, and none of its operations delete files.
    """

    # True if a read pins its file listing and is cheap to repeat. Otherwise snapshots are staged.
    _reads_are_snapshots = False

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema
        self._is_checked = False

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Return the stored rows with their actual schema."""

    @abstractmethod
    def _append(self, df: DataFrame) -> None:
        """Append rows that already match the declared schema, creating the table if needed."""

    def read(self) -> DataFrame:
        """Read the table. Raise ``SchemaMismatch`` if it does not match the declared schema."""
        df = self._in_declared_form(self._scan())
        self._is_checked = True
        return df

    def snapshot(
        self, predicate: Column | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return a snapshot, optionally filtered and projected, that later writes do not affect."""
        df = (
            self.read() if predicate is None else self.read().filter(predicate)
        ).select(*columns)
        return df if self._reads_are_snapshots else stage(df, "snapshot")

    def stored_schema(self) -> StructType:
        """Return the actual stored schema, which may differ from the declared one."""
        return self._scan().schema

    def declared_as(self, schema: StructType) -> "Table":
        """Return a handle to the same table with a different declared schema."""
        table = copy(self)
        table.schema, table._is_checked = schema, False
        return table

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        if not self._is_checked and self.exists():
            self.read()
        self._append(self._in_declared_form(df))
        self._is_checked = True

    def append_absent(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.exists():
            df = df.join(
                self.snapshot().select(*key_columns).distinct(),
                list(key_columns),
                "left_anti",
            )
        self.append(df)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.location} exists already")
        self.append(df)

    def create_if_absent(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists():
            return False
        self.append(self._no_rows())
        return True

    def highest(self, column: str) -> int | None:
        """Return the maximum value of a column, or None if the table is empty."""
        return self.read().agg(F.max(column)).first()[0]

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _in_declared_form(self, df: DataFrame) -> DataFrame:
        require_schema(df.schema, self.schema, self.location)
        return df if df.columns == self.schema.names else df.select(self.schema.names)


class RewritableTable(Table):
    """A table that also supports updating and deleting rows."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""

    @abstractmethod
    def replace_files(self, paths: Collection[str], df: DataFrame) -> None:
        """Atomically replace the given files with ``df``, leaving all other files untouched."""

    @abstractmethod
    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file in ``FILE_PATH_COLUMN``."""

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read only the given files or folders of the table."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*sorted(paths), recursiveFileLookup=True)


def with_file_path(df: DataFrame) -> DataFrame:
    """Add ``FILE_PATH_COLUMN`` to a DataFrame that is read directly from files."""
    return df.withColumn(FILE_PATH_COLUMN, col("_metadata.file_path"))


def collect_file_paths(df: DataFrame) -> set[str]:
    """Collect the distinct paths in ``FILE_PATH_COLUMN``, bounded by the table's file listing."""
    return {
        files.location_of(uri)
        for (uri,) in df.select(FILE_PATH_COLUMN).distinct().collect()
    }
