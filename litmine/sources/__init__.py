"""Sources and sinks: raw tables in, result tables and files out."""
