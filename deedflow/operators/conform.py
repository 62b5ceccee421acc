"""Cast DataFrames to a table's schema explicitly, instead of relying on the writer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructField, StructType

from deedflow.functions.numbers import fits_field_type


def is_lossy_cast(field: StructField) -> Column:
    """Return true where casting the field's column to its type would change or lose the value."""
    value = col(field.name)
    return ~when(fits_field_type(field), value.cast(field.dataType)).eqNullSafe(value)


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns by name, cast them to its types, and append ``extra_columns``.

    A value that does not fit its type fails the job, regardless of ANSI mode. To quarantine such
    rows instead, filter with ``fits_field_type`` first.
    """

    def cast_field(field: StructField) -> Column | str:
        if df.schema[field.name].dataType == field.dataType:
            return field.name
        cast_error = raise_error(
            f"{field.name} does not fit {field.dataType.simpleString()}"
        )
        value = when(
            fits_field_type(field), col(field.name).cast(field.dataType)
        ).otherwise(cast_error)
        return value.alias(field.name)

    return df.select(*map(cast_field, schema), *extra_columns)
