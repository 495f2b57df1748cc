"""Music streaming: staging, the listening star schema, query tables and reports."""
