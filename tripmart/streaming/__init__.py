"""Incremental star maintenance and the Structured Streaming loader."""
