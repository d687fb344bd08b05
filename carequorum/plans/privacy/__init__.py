"""Patient privacy: pseudonymized data releases and erasure after the retention period."""
