"""Structured Streaming jobs: windowed counts, rolling counts, feeds and upserts."""
