"""Holding analysis over the archive: episodes, durations, locations and circling detection."""
