"""Prescription analyses: quantities, medicine combinations and prescribing patterns."""
