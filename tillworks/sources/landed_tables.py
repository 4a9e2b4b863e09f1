"""Catalog views over the lake, so that SQL users can query landed files without loading them.

``raw.landed_<dataset>`` has one row per record whose field count matches its file's header. It exposes ``file_name``,
the declared columns, any extra header columns, and a ``fields`` map of all values keyed by exact header name. Columns
are resolved by name against each file's own header; missing and empty values are null. The view is refreshed whenever
the dataset is landed.
"""

from pyspark.sql import DataFrame

from tillworks.functions.csv_fields import parse_fields_sql
from tillworks.schemas import DATASET_NAMES, DATASETS
from tillworks.session import concurrently
from tillworks.sources.files import Folder
from tillworks.sources.lake import (
    PART_METADATA_SCHEMA,
    PART_METADATA_PATH,
    Lake,
    records_sql,
)
from tillworks.sources.warehouse import Warehouse

# Extra columns that are not safe SQL identifiers, or that exceed the limit, are only available through ``fields``.
_SAFE_NAME_PATTERN = r"^[a-z][a-z0-9_]{0,99}\z"
_MAX_EXTRA_COLUMNS = 500
_WHOLE_TEXT_SOURCE = "text OPTIONS (wholetext true, recursiveFileLookup true)"
_DECLARED_COLUMNS = {dataset.name: dataset.columns for dataset in DATASETS}


def landed_view(dataset: str) -> str:
    return f"raw.landed_{dataset}"


def register_landed_view(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Register the view over the files of ``dataset`` if it does not exist, and return its rows."""
    if not _is_view_registered(warehouse, dataset):
        _publish_landed_view(warehouse, dataset)
    return warehouse.read(landed_view(dataset))


def register_lake_views(warehouse: Warehouse) -> list[str]:
    """Register a view for every landed dataset and return the dataset names."""
    landed_datasets = list(
        filter(Lake(warehouse.spark, warehouse.root).has, DATASET_NAMES)
    )
    concurrently(
        warehouse.spark,
        lambda dataset: register_landed_view(warehouse, dataset),
        landed_datasets,
    )
    return landed_datasets


def refresh_landed_table(warehouse: Warehouse, dataset: str) -> None:
    """Refresh the view for ``dataset``, if registered, to reflect the currently landed files and columns."""
    if _is_view_registered(warehouse, dataset):
        _publish_landed_view(warehouse, dataset)


def _is_view_registered(warehouse: Warehouse, dataset: str) -> bool:
    return warehouse.spark.catalog.tableExists(warehouse.sql_name(landed_view(dataset)))


def _publish_landed_view(warehouse: Warehouse, dataset: str) -> None:
    view = landed_view(dataset)
    folder = Lake(warehouse.spark, warehouse.root).folder(dataset)
    Folder(warehouse.spark, f"{folder.path}/{PART_METADATA_PATH}").create()
    parts_table = warehouse.point(
        f"{view}_parts", folder.path, "value string", using=_WHOLE_TEXT_SOURCE
    )
    metadata_table = warehouse.point(
        f"{view}_notes", f"{folder.path}/{PART_METADATA_PATH}", PART_METADATA_SCHEMA
    )
    headers_sql = f"""(
        SELECT file_name, transform({parse_fields_sql("record_text")}, name -> replace(name, '""', '"')) AS header
        FROM {records_sql(_matching_parts_sql(parts_table, "0"), metadata_table)} WHERE record_no = 0
    )"""
    names = warehouse.spark.sql(
        f"SELECT DISTINCT explode(header) AS name FROM {headers_sql}"
    )
    is_reserved = names.name.isin("file_name", "fields", *_DECLARED_COLUMNS[dataset])
    extra_columns = (
        names.where(names.name.rlike(_SAFE_NAME_PATTERN) & ~is_reserved)
        .orderBy("name")
        .take(_MAX_EXTRA_COLUMNS)
    )
    columns = [
        f"{_field_sql(repr(name))} AS `{name}`"
        for name in [*_DECLARED_COLUMNS[dataset], *(row.name for row in extra_columns)]
    ]
    query = f"""
        SELECT file_name, {", ".join(columns)},
               map_from_entries(transform(array_distinct(header), name -> (name, {_field_sql("name")}))) AS fields
        FROM {records_sql(_matching_parts_sql(parts_table, "[0-9]+"), metadata_table)} JOIN {headers_sql} USING (file_name)
        LATERAL VIEW explode(array({parse_fields_sql("record_text")})) AS cells
        WHERE record_no <> 0 AND array_size(cells) = array_size(header)
    """
    warehouse.publish_view(view, query)


def _matching_parts_sql(table: str, part_pattern: str) -> str:
    """Build a subquery for the parts whose number matches ``part_pattern``.

    Parsing the number from the file path avoids registering a catalog partition for every part.
    """
    regexp_args = f"_metadata.file_path, '/file=([^/]+)/part=({part_pattern})/[^/]+$'"
    return f"""(
        SELECT value, regexp_extract({regexp_args}, 1) AS file, bigint(regexp_extract({regexp_args}, 2)) AS part
        FROM {table} WHERE regexp_like({regexp_args})
    )"""


def _field_sql(name_expr: str) -> str:
    return f"""replace(nullif(get(cells, int(array_position(header, {name_expr})) - 1), ''), '""', '"')"""
