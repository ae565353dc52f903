"""Data quality audits for issues that cleaning misses and data that it discards."""
