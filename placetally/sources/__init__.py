"""Sources and sinks: topics, drop folders and stored tables."""
