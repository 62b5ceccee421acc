"""Access to tables registered in the Spark catalog, in any storage format."""

from pyspark.sql import DataFrame

from deedflow.session import default_settings
from deedflow.sources.files import isolated_attempt_options
from deedflow.sources.table import Table


class CatalogTable(Table):
    """A catalog table named by ``location``. Appending creates it in the default format if needed."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def _scan(self) -> DataFrame:
        return self.spark.table(self.location)

    def _append(self, df: DataFrame) -> None:
        if self.exists():
            # insertInto ignores writer options, so set them on the session instead.
            with default_settings(self.spark, isolated_attempt_options()):
                df.select(self._scan().columns).write.insertInto(self.location)
        else:
            df.write.saveAsTable(self.location)
