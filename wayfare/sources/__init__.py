"""Readers: raw input files, warehouse tables, object stores, snapshot files, JDBC."""

from wayfare.sources.object_store import ObjectStore, count_data_rows, decode_csv_objects, read_object_files
from wayfare.sources.raw_files import read_raw_file, read_raw_inputs
from wayfare.sources.snapshot_files import read_snapshot_files
from wayfare.sources.tables import TableFolder
from wayfare.sources.warehouse import Warehouse

__all__ = [
    "ObjectStore",
    "TableFolder",
    "Warehouse",
    "count_data_rows",
    "decode_csv_objects",
    "read_object_files",
    "read_raw_file",
    "read_raw_inputs",
    "read_snapshot_files",
]
