"""Structured Streaming jobs: incremental ingest of committed raw files and
deduplication of stage completion events, both restartable from checkpoints."""
