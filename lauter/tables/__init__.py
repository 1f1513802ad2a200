"""Parquet tables in the session catalog, with the merge and maintenance operations used by the layers."""
