"""Sources and sinks: stored tables, JSON page exports, CSV feeds, versioned store."""
