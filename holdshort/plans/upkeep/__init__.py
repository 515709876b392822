"""Batch maintenance jobs that create, populate, correct and purge the result tables."""
