"""Structured Streaming jobs: scoring and monitoring as data arrives."""
