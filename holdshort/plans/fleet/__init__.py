"""Aircraft registry ingestion and validation, and congestion attribution by operator."""
