"""Structured Streaming jobs: raw objects and fetch responses processed as they arrive."""
