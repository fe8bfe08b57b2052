"""Readers and writers for the tables the jobs consume and produce."""

from watchpost.sources.tables import (append_json_lines, read_csv_table, read_dimension_csv,
                                      read_json_lines, read_table, require_columns,
                                      write_csv_mirror, write_table)

__all__ = ["read_table", "require_columns", "write_table", "write_csv_mirror",
           "read_csv_table", "read_dimension_csv", "append_json_lines", "read_json_lines"]
