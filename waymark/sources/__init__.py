"""Data sources and sinks: input tables, lake tables, JSON, CSV, HTTP and JDBC."""
