"""Structured Streaming jobs: checkpointed file-source streams applied with ``foreachBatch``."""
