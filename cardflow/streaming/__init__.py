"""Structured Streaming jobs: details, windowed rollups, the archive and fan-out."""
