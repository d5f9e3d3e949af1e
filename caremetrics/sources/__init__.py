"""Sources and sinks: raw table schemas, extract ingest and table publishing."""
