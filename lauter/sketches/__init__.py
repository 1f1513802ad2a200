"""Approximate queries using compact data sketches."""
