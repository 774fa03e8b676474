"""Data sources and sinks: input tables, CSV day files, the warehouse, the web and the app database."""
