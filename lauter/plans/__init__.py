"""Declarative JSON jobs: sequences of operations on named DataFrames, which Spark plans together."""
