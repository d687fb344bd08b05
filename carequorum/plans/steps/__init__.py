"""Individual steps of the report pipeline, each runnable as a standalone job."""
