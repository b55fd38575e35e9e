"""Structured Streaming jobs: recurring loads and a maintained feature matrix."""
