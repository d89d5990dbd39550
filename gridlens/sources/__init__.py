"""Table readers, JSON document feeds and sinks."""
