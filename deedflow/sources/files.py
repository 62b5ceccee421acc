"""File system helpers that Spark's API lacks, for any Hadoop-compatible file system.

As in Spark, names that start with an underscore or a dot are treated as hidden.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    """Convert a location to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _resolve_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, path = _resolve_fs_and_path(spark, folder)
    if fs.exists(path):
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                yield name


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_input_files(df: DataFrame) -> frozenset[str]:
    """Return the URIs of a DataFrame's input files."""
    # Unlike ``inputFiles``, this makes one JVM call instead of one per file.
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return frozenset(string_utils.join("\r\n", df._jdf.inputFiles()).split())


def location_of(uri: str) -> str:
    """Normalize a file URI so that paths from different Spark APIs compare equal."""
    return unquote(uri).replace(":///", ":/", 1)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether the location has data, ignoring hidden files left by incomplete writes."""
    return any(_iter_visible_names(spark, location))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, path = _resolve_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(path) or [])
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def isolated_attempt_options() -> dict[str, str]:
    """Return write options that stop an append from committing a killed job's leftover output.

    Hadoop commits every completed task it finds under ``_temporary/<attempt>``, and Spark always
    uses attempt 0. Without a unique attempt ID, a restart would duplicate those tasks' rows.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + uuid4().int % (2**31 - 1))}


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer configured with ``isolated_attempt_options``."""
    return df.write.mode("append").options(**isolated_attempt_options())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Encode text as UTF-8 and write it with ``write_bytes``."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    fs, path = _resolve_fs_and_path(spark, location)
    _, tmp_path = _resolve_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    with closing(fs.create(tmp_path)) as stream:
        stream.write(content)
    if fs.exists(path):
        raise FileExistsError(f"{location} exists already")
    if not fs.rename(tmp_path, path):
        raise OSError(f"could not create {location}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/deedflow-{uuid4().hex}"
    fs, path = _resolve_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
