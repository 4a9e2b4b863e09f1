"""Write-audit-publish tables: rebuilt in full and exposed to readers only once approved."""

from pyspark.sql import DataFrame

from tillworks.descriptions import DESCRIPTIONS
from tillworks.sources.files import Folder
from tillworks.sources.warehouse import Warehouse

_PUBLISHED_MARKER = "_PUBLISHED"


class PublishedTable:
    """Writes each build as a numbered version; publishing points the catalog table at one of them.

    Readers see the last published version until the next one replaces it, even if a run fails in between.
    Older versions are retained for readers that are still using them.
    """

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        self._warehouse = warehouse
        self._table = table
        self._folder = Folder(warehouse.spark, warehouse.path(table))

    def editions(self) -> list[str]:
        """List the names of all versions, published or not, oldest first."""
        return [name for name in self._folder.subfolders() if name.isdigit()]

    def write_edition(self, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version and return its name."""
        version = f"{int(max(self.editions(), default=0)) + 1:08d}"
        df.write.parquet(f"{self._folder.path}/{version}")
        return version

    def read_edition(self, version: str) -> DataFrame:
        return self._warehouse.spark.read.parquet(f"{self._folder.path}/{version}")

    def publish(self, version: str) -> DataFrame:
        """Publish ``version``, superseding older versions for all readers, and return the published rows."""
        self._folder.mark(f"{version}/{_PUBLISHED_MARKER}")
        return self.read()

    def read(self) -> DataFrame | None:
        """Return the latest published version, or ``None`` if nothing has been published yet."""
        published = (
            name
            for name in reversed(self.editions())
            if self._folder.has(f"{name}/{_PUBLISHED_MARKER}")
        )
        version = next(published, None)
        if version is None:
            return None
        path = f"{self._folder.path}/{version}"
        schema = self.read_edition(version).schema.toDDL()
        name = self._warehouse.point(
            self._table, path, schema, DESCRIPTIONS.get(self._table)
        )
        return self._warehouse.spark.table(name)
