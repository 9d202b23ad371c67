"""Structured Streaming form of the cloud rollup."""
