"""The four standard questions, and the report that answers them from the raw files."""
