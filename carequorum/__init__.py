"""PySpark ingestion, validation and analytics for healthcare network records."""
