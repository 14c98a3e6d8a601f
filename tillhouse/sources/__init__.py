"""Table definitions, extract readers and warehouse storage."""
