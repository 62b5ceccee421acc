"""Parse table locations and database connection settings for the CLI."""

import os
from collections.abc import Mapping
from configparser import ConfigParser
from string import Template

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from deedflow.register.tables import get_constraints
from deedflow.sources.catalog import CatalogTable
from deedflow.sources.csv import CsvTable
from deedflow.sources.jdbc import Database, JdbcTable
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.table import Table
from deedflow.sources.versioned import DailyTable, VersionedTable

HELP = """\
a TABLE is one of:
  PATH            a Parquet file or folder
  csv:PATH        a folder of CSV files with headers
  versioned:PATH  Parquet that can be rewritten
  daily:PATH      Parquet with a folder per day, in which days can be replaced
  catalog:NAME    a table in Spark's catalog
  db:DB/NAME      a table in the database that section DB of the --connections file describes
"""

_TABLE_TYPES = {
    "csv": CsvTable,
    "versioned": VersionedTable,
    "daily": DailyTable,
    "catalog": CatalogTable,
}


def open_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    databases: Mapping[str, Database],
) -> Table:
    """Open the table at ``location``, which must use one of the formats listed in ``HELP``."""
    scheme, _, path = location.partition(":")
    if scheme == "db":
        db_name, _, table_name = path.partition("/")
        return JdbcTable(
            spark,
            table_name,
            schema,
            get_database(db_name, databases),
            get_constraints(schema),
        )
    if scheme in _TABLE_TYPES and path:
        return _TABLE_TYPES[scheme](spark, path, schema)
    return ParquetTable(spark, location, schema)


def get_database(section: str, databases: Mapping[str, Database]) -> Database:
    """Return the database configured in the given section of the connections file."""
    if section not in databases:
        raise ValueError(f"the connections file has no section [{section}]")
    return databases[section]


def read_connections(path: str) -> dict[str, Database]:
    """Read database configurations from an INI file, keyed by section name.

    Each section requires ``url`` and may set ``connections``, ``quote``, ``atomic`` and Spark
    options. ``${NAME}`` expands to an environment variable, which keeps passwords out of the file.
    """
    config = ConfigParser(interpolation=None)
    config.optionxform = str
    with open(path, encoding="utf-8") as config_file:
        config.read_file(config_file)
    return {name: _parse_database_config(config[name]) for name in config.sections()}


def _parse_database_config(section: Mapping[str, str]) -> Database:
    options = {
        key: Template(value).substitute(os.environ) for key, value in section.items()
    }
    return Database(
        url=options.pop("url"),
        connections=int(options.pop("connections", Database.connections)),
        quote=options.pop("quote", Database.quote),
        atomic=ConfigParser.BOOLEAN_STATES[options.pop("atomic", "false").lower()],
        options=options,
    )
