"""Data sources and sinks: monthly folders, versioned tables and warehouses."""
