"""Data lake jobs implemented as Structured Streaming queries over incoming files."""
