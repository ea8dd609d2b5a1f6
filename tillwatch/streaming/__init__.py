"""Structured Streaming jobs that ingest files from a landing folder and incrementally update output tables."""
