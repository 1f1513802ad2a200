"""Shared test data, pure-Python reference implementations and helpers."""
