"""Raw source tables: declared schemas, scans and validation."""

from .reader import SchemaMismatch, Sources, check_schema, read_source, table_path
from .schemas import SCHEMAS

__all__ = ["SCHEMAS", "SchemaMismatch", "Sources", "check_schema", "read_source", "table_path"]
