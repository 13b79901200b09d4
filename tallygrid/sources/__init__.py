"""I/O for input tables, CSV sheets, scratch storage and atomic releases."""
