"""Structured Streaming jobs: readings and observations that arrive as files over time."""
