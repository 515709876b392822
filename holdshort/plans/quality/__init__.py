"""Data quality checks for the feeds: late data, outages and anomalous transponder addresses."""
