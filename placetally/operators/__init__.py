"""DataFrame transformations shared by all jobs, for both batch and streaming input."""
