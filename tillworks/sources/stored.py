"""Read any warehouse table by name, regardless of its storage layout."""

from pyspark.sql import DataFrame

from tillworks.schemas import DATASET_NAMES
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.landed_tables import register_landed_view, landed_view
from tillworks.sources.published_table import PublishedTable
from tillworks.sources.warehouse import Warehouse


class TableNotPublishedError(LookupError):
    """Raised when a table has been built but none of its versions has been published."""


def read_stored_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current rows of a regular, landed, keyed or published table, even if another session wrote it."""
    for dataset in DATASET_NAMES:
        if table == landed_view(dataset):
            return register_landed_view(warehouse, dataset)
    if keyed_table := KeyedTable.find(warehouse, table):
        return keyed_table.read()
    published_table = PublishedTable(warehouse, table)
    if not published_table.editions():
        return warehouse.read(table)
    published_df = published_table.read()
    if published_df is None:
        raise TableNotPublishedError(f"no edition of {table} has been published yet")
    return published_df
