"""Readers and writers: the input tables, locale CSV, NDJSON, GeoJSON, layers, snapshots."""

from linkflow.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
