"""Music streaming: the event log, song catalog, star schema and listening reports."""
