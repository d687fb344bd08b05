"""Analyses of patient demographics, identity and care history."""
