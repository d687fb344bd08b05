"""Batch analyses, organized by subject area.

In each package, the transformation modules take and return DataFrames, ``jobs`` runs them on a data
directory, and ``sql`` holds the equivalent plain SQL for each job.
"""
