"""Continuous and batch-incremental maintenance of the curated tables and results."""
