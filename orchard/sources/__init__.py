"""Table readers with declared schemas, and report writers."""
