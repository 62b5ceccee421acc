"""Relational table definitions and constraints for the register and the target."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import IntegerType, StructType

from deedflow.register import limits
from deedflow.schemas import (
    TABLE_SCHEMAS,
    TARGET_SCHEMA,
    build_schema,
    get_column_types,
)
from deedflow.sources.constraints import Constraints
from deedflow.sources.jdbc import Database, JdbcTable

KEY_COLUMNS = ("id", "owner_id", "person_id")

# The target has no primary key, because overlapping runs may insert the same house twice.
_CONSTRAINTS = {
    "persons": Constraints(
        lengths=limits.PERSON_TEXT_LENGTHS, primary_key="id", unique=["national_code"]
    ),
    "houses": Constraints(lengths=limits.HOUSE_TEXT_LENGTHS, primary_key="id"),
    "loaded_houses": Constraints(required=TARGET_SCHEMA.names),
}


def get_constraints(schema: StructType) -> Constraints:
    """Return a schema's constraints, excluding foreign keys. An unknown schema has none."""
    matches = (
        constraints
        for name, constraints in _CONSTRAINTS.items()
        if TABLE_SCHEMAS[name] == schema
    )
    return next(matches, Constraints())


def with_narrow_keys(schema: StructType) -> StructType:
    """Return the schema with 32-bit key columns, matching a database's serial columns."""
    int_key_types = {
        name: IntegerType() for name in KEY_COLUMNS if name in schema.names
    }
    return build_schema(**get_column_types(schema) | int_key_types)


def build_jdbc_tables(
    spark: SparkSession, database: Database, narrow_keys: bool
) -> list[JdbcTable]:
    """Return the persons, houses and target tables with their default names, in creation order."""
    house_constraints = replace(
        _CONSTRAINTS["houses"], references={"owner_id": "persons"}
    )
    tables = []
    for name, constraints in (_CONSTRAINTS | {"houses": house_constraints}).items():
        schema = (
            with_narrow_keys(TABLE_SCHEMAS[name])
            if narrow_keys
            else TABLE_SCHEMAS[name]
        )
        tables.append(JdbcTable(spark, name, schema, database, constraints))
    return tables
