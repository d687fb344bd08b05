"""Idempotent merges of incoming batches into stored tables, safe to rerun after an interruption."""
