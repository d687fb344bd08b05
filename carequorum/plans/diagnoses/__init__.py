"""Analyses of how diagnoses are distributed over time and across patients."""
