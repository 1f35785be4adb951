"""Incremental jobs: streams and upserts that keep tables current."""
