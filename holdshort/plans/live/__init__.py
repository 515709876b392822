"""The streaming jobs, run over recorded feeds."""
