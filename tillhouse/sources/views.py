"""Named SQL views over warehouse tables.

A Spark view is bound to the folders its tables had when the view was created. Published views are therefore
tracked, and the warehouse refreshes them after every commit that changes one of their tables.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from hashlib import sha256
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Table
from tillhouse.sources.folders import Folder

if TYPE_CHECKING:
    from tillhouse.sources.warehouse import Warehouse

_OWNER_PROPERTY = "tillhouse.warehouse"


@dataclass(frozen=True)
class View:
    """A named SQL query with ``{name}`` placeholders for its warehouse tables."""

    name: str
    tables: tuple[Table, ...]
    query: str

    def reads_any(self, table_names: Collection[str]) -> bool:
        return any(table.name in table_names for table in self.tables)


# Temporary views per session: view name -> (warehouse location, view definition).
_session_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, View]]] = (
    WeakKeyDictionary()
)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _get_view_metadata_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.location}/_views")


def _build_table_subquery(warehouse: Warehouse, table: Table) -> str:
    """Build a UNION ALL subquery over the table's current folders. The empty first branch sets the column types."""
    typed_nulls = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {column}"
        for column, sql_type in table.types.items()
    )
    columns = ", ".join(table.columns)
    scans = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(folder)}"
        for folder in warehouse.folders(table)
    ]
    return "(" + " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans]) + ")"


def publish_view(
    warehouse: Warehouse, view: View, database: str | None = None
) -> DataFrame:
    """Create or replace the view, register it for automatic refresh, and return its current rows.

    By default this is a temporary view, refreshed by commits made in this session. With a ``database`` it is
    a persistent catalog view, refreshed by commits from any session that shares the catalog.
    """
    spark = warehouse.spark
    if database is None:
        table_dfs = {table.name: warehouse.read(table) for table in view.tables}
        spark.sql(view.query, **table_dfs).createOrReplaceTempView(view.name)
        _session_views.setdefault(spark, {})[view.name] = warehouse.location, view
        return spark.table(view.name)
    view_json = json.dumps(
        [
            database,
            view.name,
            {table.name: table.types for table in view.tables},
            view.query,
        ]
    )
    if not (metadata_folder := _get_view_metadata_folder(warehouse)).has(
        file_name := f"{_sha256_hex(view_json)}.json"
    ):
        metadata_folder.publish_text(file_name, view_json)
    qualified_name = f"{_quote_identifier(database)}.{view.name}"
    owner = _sha256_hex(warehouse.location)
    query = view.query.format(
        **{table.name: _build_table_subquery(warehouse, table) for table in view.tables}
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}') AS {query}"
    )
    return spark.table(qualified_name)


def _owns_view(warehouse: Warehouse, name: str) -> bool:
    """Return whether the catalog view exists and is owned by this warehouse. A copy counts as a different owner."""
    spark = warehouse.spark
    owner_property = (_OWNER_PROPERTY, _sha256_hex(warehouse.location))
    return (
        spark.catalog.tableExists(name)
        and owner_property in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    )


def refresh_views(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Recreate the warehouse's views that depend on any of the given tables."""
    for location, view in list(_session_views.get(warehouse.spark, {}).values()):
        if location == warehouse.location and view.reads_any(table_names):
            publish_view(warehouse, view)
    metadata_folder = _get_view_metadata_folder(warehouse)
    for file_name in metadata_folder.names():
        database, name, table_schemas, query = json.loads(
            metadata_folder.read_text(file_name)
        )
        view = View(
            name, tuple(Table(*entry) for entry in table_schemas.items()), query
        )
        if view.reads_any(table_names) and _owns_view(
            warehouse, f"{_quote_identifier(database)}.{name}"
        ):
            publish_view(warehouse, view, database)
