"""Pipeline stages from raw feeds to congestion metrics, each exposed as a separate table."""
