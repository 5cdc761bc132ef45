"""Structured Streaming: running queries to completion, sinks, keyed state
and watermarked window jobs."""
