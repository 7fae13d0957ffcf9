"""Batch jobs that count stored posts and keep the stored tables up to date."""
