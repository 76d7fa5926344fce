"""Streaming jobs: continuous staging, windows, sessions, de-duplication and upserts."""
