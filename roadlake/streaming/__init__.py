"""Streaming sinks, supervision, versioned tables and exactly-once database loading."""
