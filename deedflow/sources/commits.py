"""A commit log for publishing written folders atomically."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deedflow.sources import files

# Group commit files into subfolders to keep directory listings small for long-running streams.
_COMMITS_PER_GROUP = 1000

FOLDER_PATTERN = "[0-9]*"


def new_commit_folder_name(version: int) -> str:
    """Generate a unique folder name for a commit attempt."""
    return f"{version:09d}-{uuid4().hex}"


class CommitLog:
    """A log of small manifests under ``_commits``, versioned from 0, that list folders or files.

    Data is written to a new folder first and only then referenced by a commit. Readers therefore
    never see a partial write, and nothing has to be overwritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def count(self) -> int:
        """Return the number of commits, which is also the next version."""
        log_dir = f"{self.location}/_commits"
        for group in reversed(files.list_visible_names(self.spark, log_dir)):
            if versions := files.list_visible_names(self.spark, f"{log_dir}/{group}"):
                return int(versions[-1]) + 1
        return 0

    def folders(self, version: int) -> list[str]:
        """Return the folders listed in a commit, relative to ``location``."""
        return files.read_text(self.spark, self._file(version)).splitlines()

    def latest(self) -> list[str]:
        """Return the folders listed in the latest commit."""
        if not (count := self.count()):
            raise FileNotFoundError(f"nothing has been committed to {self.location}")
        return self.folders(count - 1)

    def record(self, version: int, folders: Sequence[str]) -> None:
        """Commit fully written folders. Fails if the version already exists."""
        files.write_text(self.spark, self._file(version), "\n".join(folders))

    def write(self, version: int, df: DataFrame, beside: Sequence[str] = ()) -> None:
        """Write ``df`` and commit it as the next version, along with the folders in ``beside``.

        Retrying the latest version is a no-op.
        """
        count = self.count()
        if version not in (count - 1, count):
            raise ValueError(f"{self.location} expects commit {count}, not {version}")
        if version == count:
            folder = new_commit_folder_name(version)
            df.write.parquet(f"{self.location}/{folder}")
            self.record(version, [*beside, folder])

    def _file(self, version: int) -> str:
        return f"{self.location}/_commits/{version // _COMMITS_PER_GROUP:06d}/{version:09d}"
