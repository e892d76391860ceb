"""Batch operators that transform DataFrames and models."""
