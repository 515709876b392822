"""The seven dashboard panels, their refresh job, and related views."""
