"""Epidemic detection by majority vote, where each doctor votes for their most frequent diagnosis."""
