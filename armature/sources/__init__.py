"""Table schemas, readers and sinks."""
from armature.sources.tables import Tables, read_table, table_path

__all__ = [
    "Tables",
    "read_table",
    "table_path",
]
