"""Declared schemas and readers for input and control tables."""

from partwise.sources.schemas import SCHEMAS, schema_of
from partwise.sources.tables import read_table

__all__ = ["SCHEMAS", "schema_of", "read_table"]
