"""Declared schemas of the register (the source), its feeds and the warehouse table (the target)."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatch(ValueError):
    """Raised when column names or types do not match the declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    schema: StructType, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    """Map column names to data types, in the form that ``build_schema`` accepts."""
    return {field.name: field.dataType for field in schema if field.name not in without}


def require_schema(actual: StructType, expected: StructType, context: str) -> None:
    """Raise ``SchemaMismatch`` unless column names and types match. Column order is ignored."""
    actual_types = get_column_types(actual)
    expected_types = get_column_types(expected)
    errors = [
        f"missing column {name}" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"unexpected column {name}"
        for name in actual_types
        if name not in expected_types
    ]
    errors += [
        f"{name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
        for name, data_type in expected_types.items()
        if name in actual_types
        and actual_types[name].simpleString() != data_type.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{context}: {'; '.join(errors)}")


PERSONS_SCHEMA = build_schema(
    id=LongType(),
    f_name=StringType(),
    l_name=StringType(),
    national_code=StringType(),
    place_of_birth=StringType(),
    birthday=DateType(),
    time_stamp=TimestampNTZType(),
)

HOUSES_SCHEMA = build_schema(
    id=LongType(),
    area=IntegerType(),
    number_of_bedroom=DoubleType(),
    number_of_bathroom=DoubleType(),
    year=StringType(),
    plot_size=IntegerType(),
    floor=IntegerType(),
    is_plot_owned=BooleanType(),
    parking_lot_owned=IntegerType(),
    is_single_unit=BooleanType(),
    owner_id=LongType(),
    house_price=LongType(),
    time_stamp=TimestampNTZType(),
)

TARGET_SCHEMA = build_schema(
    id=LongType(),
    area=IntegerType(),
    number_of_bedroom=FloatType(),
    number_of_bathroom=FloatType(),
    year=StringType(),
    plot_size=IntegerType(),
    floor=IntegerType(),
    is_plot_owned=BooleanType(),
    parking_lot_owned=IntegerType(),
    is_single_unit=BooleanType(),
    house_price=IntegerType(),
    person_id=LongType(),
    owner_full_name=StringType(),
    time_stamp=TimestampNTZType(),
)

# Target rows with lineage columns: the data file id and the time of the run that wrote it.
TARGET_FILES_SCHEMA = build_schema(
    **get_column_types(TARGET_SCHEMA), file_id=LongType(), written_at=TimestampNTZType()
)

HOUSE_EXTRACTS_SCHEMA = build_schema(
    **get_column_types(HOUSES_SCHEMA), extracted_at=TimestampNTZType()
)

# Pending rows have no id yet, so they are keyed by batch id and row number.
BATCH_KEY = ["batch_id", "row_no"]

PERSON_BATCHES_SCHEMA = build_schema(
    batch_id=LongType(),
    row_no=IntegerType(),
    **get_column_types(PERSONS_SCHEMA, without=("id",)) | {"birthday": StringType()},
)

HOUSE_BATCHES_SCHEMA = build_schema(
    batch_id=LongType(),
    row_no=IntegerType(),
    **get_column_types(HOUSES_SCHEMA, without=("id",)),
)

RUN_HISTORY_SCHEMA = build_schema(
    time_stamp=TimestampNTZType(),
    target_ids=LongType(),
    new_rows=LongType(),
    old_rows=LongType(),
    total_rows=LongType(),
)

TABLE_SCHEMAS = {
    "persons": PERSONS_SCHEMA,
    "houses": HOUSES_SCHEMA,
    "loaded_houses": TARGET_SCHEMA,
    "loaded_house_files": TARGET_FILES_SCHEMA,
    "house_extracts": HOUSE_EXTRACTS_SCHEMA,
    "person_batches": PERSON_BATCHES_SCHEMA,
    "house_batches": HOUSE_BATCHES_SCHEMA,
    "run_history": RUN_HISTORY_SCHEMA,
}
