"""Command-line interface for running jobs and reports on the lake at a given storage root."""
