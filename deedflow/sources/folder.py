"""Access to a folder of tables, each stored as ``<name>.parquet`` under its standard name.

Jobs treat the folder as read-only and write to working copies in the scratch folder. This makes
them dry runs of the equivalent jobs on caller-specified tables.
"""

from collections.abc import Collection
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.schemas import TABLE_SCHEMAS
from deedflow.session import run_concurrently
from deedflow.sources import files
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.scratch import new_scratch_path
from deedflow.sources.table import RewritableTable, Table, with_file_path
from deedflow.sources.versioned import VersionedTable

AnyTable = TypeVar("AnyTable", bound=Table)


class ShallowClone(RewritableTable):
    """A zero-copy clone of a table.

    It reads the source table's files without modifying them and stores new writes under its own
    location. The clone exists only for the lifetime of this object.
    """

    _reads_are_snapshots = True

    def __init__(self, source: ParquetTable, location: str):
        super().__init__(source.spark, location, source.schema)
        self._inherited = source.read()
        self._own = VersionedTable(self.spark, location, self.schema)

    def exists(self) -> bool:
        return True

    def written(self) -> DataFrame:
        """Read back only the rows that were written to the clone."""
        return self._own.read() if self._own.exists() else self._no_rows()

    def replace(self, df: DataFrame) -> None:
        self._own.replace(df)
        self._inherited = self.read_files([])

    def replace_files(self, paths: Collection[str], df: DataFrame) -> None:
        inherited_paths = set(
            map(files.location_of, files.get_input_files(self._inherited))
        )
        self._own.replace_files(set(paths) - inherited_paths, df)
        self._inherited = self.read_files(inherited_paths.difference(paths))

    def read_with_files(self) -> DataFrame:
        source_df = with_file_path(self._inherited)
        return (
            source_df.union(self._own.read_with_files())
            if self._own.exists()
            else source_df
        )

    def _scan(self) -> DataFrame:
        return (
            self._inherited.union(self._own.read())
            if self._own.exists()
            else self._inherited
        )

    def _append(self, df: DataFrame) -> None:
        self._own.append(df)


def open_table(spark: SparkSession, folder: str, name: str) -> ParquetTable:
    """Return a handle to the named table in the folder."""
    return ParquetTable(spark, f"{folder}/{name}.parquet", TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table and validate it against its declared schema."""
    return open_table(spark, folder, name).read()


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_tables_by_name(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables into a dict, for reports that label rows by table name."""
    return dict(zip(names, read_tables(spark, folder, *names), strict=True))


def create_scratch_table(
    spark: SparkSession,
    prefix: str,
    schema: StructType,
    table_cls: type[AnyTable] = ParquetTable,
) -> AnyTable:
    """Return a handle to a new table in the scratch folder, without writing anything."""
    return table_cls(spark, new_scratch_path(spark, prefix), schema)


def shallow_clone_table(spark: SparkSession, folder: str, name: str) -> ShallowClone:
    """Return a writable shallow clone of the named table."""
    return ShallowClone(open_table(spark, folder, name), new_scratch_path(spark, name))


def copy_table_as(
    spark: SparkSession, folder: str, name: str, table_cls: type[AnyTable]
) -> AnyTable:
    """Write a full copy of the named table to the scratch folder as a ``table_cls`` table."""
    table_copy = create_scratch_table(spark, name, TABLE_SCHEMAS[name], table_cls)
    table_copy.create(read_table(spark, folder, name))
    return table_copy


def create_versioned_target(spark: SparkSession, folder: str) -> VersionedTable:
    """Copy ``loaded_house_files`` to a versioned scratch table with one file per ``file_id``."""
    name = "loaded_house_files"
    target = create_scratch_table(spark, name, TABLE_SCHEMAS[name], VersionedTable)
    target.create_in_files(read_table(spark, folder, name), "file_id")
    return target
