"""Table readers and the document collection store."""

from tumbletally.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
