"""Streaming loads. Each processes all available input, checkpoints alongside its target table, and stops."""
