"""Input tables: explicit schemas, readers and the warehouse extract."""

from salespulse.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
