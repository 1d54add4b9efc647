"""Data sources and sinks: input tables, file trees, stored tables and run logs."""
