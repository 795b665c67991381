"""Readers: declared-schema table reads, JDBC extracts and the change-feed stream."""

from reelsync.sources.catalog import SCHEMAS, FilmSource, load_source, read_table, table_path

__all__ = ["SCHEMAS", "FilmSource", "load_source", "read_table", "table_path"]
