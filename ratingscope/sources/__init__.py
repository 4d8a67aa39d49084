"""Table readers, JSON-line parsing, and writers."""
