"""Data quality reports: feed profiling, cross-layer reconciliation and fetch health."""
