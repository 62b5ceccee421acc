"""Schema validation against the footer of every Parquet file in a table.

Spark infers the schema from one file and reads columns missing from other files as null. A load
would then silently drop houses, duplicate them or assign them the wrong names.
"""

import json
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from deedflow.schemas import require_schema, build_schema
from deedflow.session import create_local_df
from deedflow.sources import files
from deedflow.sources.shipping import ship_package

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_FEW_FILES = 64


def require_file_schemas(
    spark: SparkSession, uris: Collection[str], schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` unless every file matches the schema, ignoring partition columns."""
    for uri in sorted(
        uris if len(uris) <= _FEW_FILES else _find_one_file_per_schema(spark, uris)
    ):
        expected_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in uri]
        )
        require_schema(read_file_schema(spark, uri), expected_schema, uri)


def read_file_schema(spark: SparkSession, uri: str) -> StructType:
    """Read a Parquet file's schema from its footer and convert it to Spark types."""
    reader, filters, converter = (
        getattr(spark._jvm, f"org.apache.{class_name}")
        for class_name in (
            "parquet.hadoop.ParquetFileReader",
            "parquet.format.converter.ParquetMetadataConverter",
            "spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
        )
    )
    path = files.hadoop_path(spark, files.location_of(uri))
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), path, filters.SKIP_ROW_GROUPS
    )
    jvm_schema = converter(spark._jconf).convert(footer.getFileMetaData().getSchema())
    return StructType.fromJson(json.loads(jvm_schema.json()))


def _find_one_file_per_schema(spark: SparkSession, uris: Collection[str]) -> list[str]:
    """Read all footers on the executors and return one file URI per distinct schema."""
    ship_package(spark)
    uris_df = create_local_df(spark, zip(uris), build_schema(uri=StringType()))
    fingerprints_df = uris_df.mapInArrow(_kinds, "kind string, uri string")
    return [
        uri for _, uri in fingerprints_df.groupBy("kind").agg(F.min("uri")).collect()
    ]


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            map(_read_schema_fingerprint, batch["uri"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"kind": fingerprints, "uri": batch["uri"]})


def _read_schema_fingerprint(uri: str) -> str:
    """Return the file's schema as a string, or its URI as a unique fallback if PyArrow fails."""
    try:
        fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        return repr(
            [(field.name, field.type) for field in pq.read_schema(path, filesystem=fs)]
        )
    except (OSError, pa.ArrowException):
        return uri
