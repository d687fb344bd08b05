"""Load raw files into typed tables and report malformed lines."""
