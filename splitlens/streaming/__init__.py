"""Structured Streaming jobs: first exposures and per-person finance dates."""
