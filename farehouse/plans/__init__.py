"""Job orchestration: the monthly pipeline and failure recovery."""
