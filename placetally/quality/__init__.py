"""Data quality checks for both topics: dropped records, producer payloads and incorrect published results."""
