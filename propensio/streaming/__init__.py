"""Structured Streaming jobs: ingest arriving snapshots, rescore days as rows land, keep the audience current."""
