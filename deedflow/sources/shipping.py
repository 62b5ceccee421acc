"""Distribution of this package to executors, for jobs whose tasks run Python code."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from deedflow.sources import files
from deedflow.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, once per application.

    Do nothing if it was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        zip_path = (
            f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
