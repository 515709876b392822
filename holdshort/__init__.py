"""Airport congestion analytics over aircraft position reports, in batch and streaming."""

from holdshort.settings import Settings, Thresholds, Weights

__all__ = ["Settings", "Thresholds", "Weights"]
