"""Table sources: declared schemas, loaders and the versioned Parquet table store."""

from shelfwise.sources.catalog import SCHEMAS, Tables, one_per_recid

__all__ = ["SCHEMAS", "Tables", "one_per_recid"]
