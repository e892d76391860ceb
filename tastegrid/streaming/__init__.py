"""Structured Streaming jobs that update a store, committing one version per micro-batch."""
