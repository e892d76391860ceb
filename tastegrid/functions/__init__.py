"""Column expressions over ratings, vectors and text lines, and helpers for Arrow batches."""
