"""Structured Streaming jobs: ingestion, congestion scoring and live detectors."""
