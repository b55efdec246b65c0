"""Table readers, CSV export parsing and session views."""
