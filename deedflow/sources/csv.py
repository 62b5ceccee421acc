"""Lossless CSV reading and writing.

Files have a header, records end with a line feed, and quoting follows RFC 4180. As in most database
dumps, an empty field is null and a quoted empty field is an empty string.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from deedflow.sources import files
from deedflow.sources.table import Table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 1_000_000


class CsvTable(Table):
    """A folder of CSV files. Reads fail if a header or record does not match the schema.

    Spark parses only the columns that a query uses; ``snapshot`` parses and validates all of them.
    """

    def exists(self) -> bool:
        return files.has_data(self.spark, self.location)

    def snapshot(
        self, where: Column | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        return super().snapshot(where).select(*columns)

    def _scan(self) -> DataFrame:
        # Spark reads any string equal to nullValue as null, so use a sentinel that cannot occur.
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            self.location,
            schema=self.schema,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=True,
            nullValue=uuid4().hex,
            unescapedQuoteHandling="RAISE_ERROR",
        )

    def _append(self, df: DataFrame) -> None:
        files.create_append_writer(df).options(
            **_CSV_OPTIONS,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=_ROWS_PER_FILE,
        ).csv(self.location)
