"""Court table sources and fact-table sinks."""

from clearslate.sources.court import Court, read_store_table, read_table, table_path

__all__ = ["Court", "read_table", "read_store_table", "table_path"]
