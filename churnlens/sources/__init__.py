"""Input tables, stage tables and saved models."""

from churnlens.sources.tables import read_subscribers, read_table, table_path

__all__ = ["read_subscribers", "read_table", "table_path"]
