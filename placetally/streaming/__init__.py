"""Streaming jobs that consume a topic or a drop folder."""
