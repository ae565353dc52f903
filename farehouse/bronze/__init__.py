"""Bronze layer: validation and profiling of raw monthly files."""
