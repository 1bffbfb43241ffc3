"""Sources and sinks: stored tables, topics, watchlists and price files."""
