"""Structured Streaming forms of the load, the export repair and the fraud alerts."""
