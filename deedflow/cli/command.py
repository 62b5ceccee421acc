"""Command definition, execution context and shared CLI options."""

import json
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.cli.locations import open_table
from deedflow.register.persons import NAME_COLUMNS
from deedflow.schemas import PERSONS_SCHEMA
from deedflow.sources.folder import AnyTable
from deedflow.sources.jdbc import Database
from deedflow.sources.table import Table

_MAX_DISPLAY_ROWS = 100

Option = tuple[str, dict]


@dataclass(frozen=True)
class Call:
    """The Spark session, parsed arguments and configured databases for one command invocation."""

    spark: SparkSession
    arguments: Namespace
    databases: Mapping[str, Database]

    def table(
        self, option_name: str, schema: StructType, table_type: type[AnyTable] = Table
    ) -> AnyTable | None:
        """Open the table specified by an option, or return None if the option was omitted."""
        location = getattr(self.arguments, option_name)
        if location is None:
            return None
        table = open_table(self.spark, location, schema, self.databases)
        if not isinstance(table, table_type):
            raise ValueError(
                f"--{option_name} must name a {table_type.__name__}, not {location}"
            )
        return table

    def rows(self, option_name: str, schema: StructType) -> DataFrame:
        """Return a snapshot of the table specified by an option."""
        return self.table(option_name, schema).snapshot()

    def names(self) -> DataFrame:
        """Return a snapshot of the id and name columns of ``--persons``."""
        return self.table("persons", PERSONS_SCHEMA).snapshot(columns=NAME_COLUMNS)

    def require_new_output(self) -> None:
        """Fail fast if ``--output`` already exists, since the report could not be written there."""
        if (
            getattr(self.arguments, "output", None)
            and self.table("output", StructType()).exists()
        ):
            raise FileExistsError(f"{self.arguments.output} exists already")

    def deliver(self, report: DataFrame) -> None:
        """Write the full report to ``--output``, or show its first rows if the option is unset."""
        if output := self.table("output", report.schema):
            output.create(report)
        else:
            report.show(_MAX_DISPLAY_ROWS, truncate=False)


class Command(NamedTuple):
    """A CLI subcommand whose name and help text come from the name and docstring of ``run``."""

    run: Callable[[Call], None]
    options: list[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def print_json(**values) -> None:
    """Print a command's result as a single JSON line for the scheduler to parse."""
    print(json.dumps(values))


def option(flag: str, description: str, **kwargs) -> Option:
    """Define a CLI option, passing ``kwargs`` through to ``argparse``."""
    return flag, {"help": description, **kwargs}


def flag_option(flag: str, description: str) -> Option:
    """Define a boolean flag."""
    return option(flag, description, action="store_true")


def table_option(flag: str, description: str, required: bool = True) -> Option:
    """Define an option that takes a table location."""
    return option(flag, description, metavar="TABLE", required=required)


HOUSES_OPTION = table_option("--houses", "the register's houses")
PERSONS_OPTION = table_option("--persons", "the register's persons")
TARGET_OPTION = table_option("--target", "the warehouse table")
OUTPUT_OPTION = table_option("--output", "a new table for the report", required=False)
# Jobs that modify tables cannot reproduce their report on a rerun, so it must be saved in full.
REQUIRED_OUTPUT_OPTION = table_option("--output", "a new table for the report")
