"""Structured Streaming jobs: continuous ingest, scoring, bar building and feature upkeep."""
