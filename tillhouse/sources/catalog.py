"""Expose lakehouse tables as Spark catalog views for consumers that do not use this package."""

import posixpath
from urllib.parse import unquote

from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table


def register_views(lake: Lakehouse, schema_prefix: str = "") -> None:
    """Create or replace a view, such as ``silver.products``, over each table's current version.

    Views reference Parquet files directly and stay pinned to that version until this is run again.
    """
    for (layer, name), table in lake.tables().items():
        schema = f"{schema_prefix}{layer}"
        # Keep this separate from the table data, because dropping a schema deletes its folder.
        schema_location = lake.root / "catalog" / schema
        lake.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{schema_location}'"
        )
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {_build_view_query(table)}"
        )


def _build_view_query(table: Table) -> str:
    df = table.read()
    files = sorted(unquote(uri) for uri in df.inputFiles())
    if not files:
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in df.dtypes
        )
        return f"SELECT {columns} WHERE false"
    folder = posixpath.commonprefix(files).rpartition("/")[0]
    pattern = ",".join(path.removeprefix(f"{folder}/") for path in files)
    return f"SELECT * FROM parquet.`{folder}/{{{pattern}}}`"
