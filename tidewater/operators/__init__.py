"""Reusable DataFrame operators: deduplication, aggregation, windows, ranking
and arrival-order (watermark) semantics."""
