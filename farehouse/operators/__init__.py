"""Generic DataFrame operators with no trip-specific logic."""
