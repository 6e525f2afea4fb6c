"""Reading the feeds: declared-schema scans, snapshot choice, completeness and landing."""

from creatorlens.sources.tables import CreatorTables, read_raw, read_table

__all__ = ["CreatorTables", "read_raw", "read_table"]
