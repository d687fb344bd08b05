"""Audits of the stored tables for data quality issues that distort counts, joins and votes."""
