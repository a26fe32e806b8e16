"""Readers and writers for ticket tables."""

from ticketlens.sources.tables import read_if_written, read_table, read_tickets, json_scan
from ticketlens.sources.sinks import (
    output_path,
    shared_dir,
    write_table,
    write_partitioned,
)

__all__ = [
    "read_if_written",
    "read_table",
    "read_tickets",
    "json_scan",
    "output_path",
    "shared_dir",
    "write_table",
    "write_partitioned",
]
