"""Trend analysis of stored metrics: congestion spells, peaks, anomalies and correlations between airports."""
