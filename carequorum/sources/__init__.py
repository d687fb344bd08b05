"""I/O for stored tables, raw text files, scratch space and versioned tables."""
