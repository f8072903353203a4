"""Readers and writers for the inventory tables and request logs."""

from stowage.sources.parquet import load_inventory, load_log, read_table, write_inventory, read_inventory

__all__ = ["load_inventory", "load_log", "read_table", "write_inventory", "read_inventory"]
