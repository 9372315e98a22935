"""Parquet tables in the raw, stage and mart layers, with utilities for updating them safely."""

from tremorsight.warehouse.layers import LAYERS, Warehouse
from tremorsight.warehouse.layout import Layout
from tremorsight.warehouse.table import ConcurrentWriteError, Table

__all__ = ["LAYERS", "ConcurrentWriteError", "Layout", "Table", "Warehouse"]
