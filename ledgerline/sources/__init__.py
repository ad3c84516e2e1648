"""Sources: the shop's relational tables (Parquet, JDBC, catalog) and JSON-lines loads."""

from ledgerline.sources.tables import (
    SchemaMismatch,
    ShopTables,
    check_schema,
    read_loaded_lines,
    read_parquet_table,
    read_shop_tables,
    shop_tables_from,
)

__all__ = [
    "SchemaMismatch",
    "ShopTables",
    "check_schema",
    "read_loaded_lines",
    "read_parquet_table",
    "read_shop_tables",
    "shop_tables_from",
]
