"""Streaming: sources, parsers, exactly-once delivery helpers and the stream jobs."""
