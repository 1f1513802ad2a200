"""Layered ingestion for PySpark: load raw JSON feeds into versioned tables and live aggregates."""

from lauter.session import build_session
from lauter.tables.lake import Lake
from lauter.tables.layout import Layout

__all__ = ["Lake", "Layout", "build_session"]
