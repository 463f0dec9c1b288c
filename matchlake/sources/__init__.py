"""Data I/O: declared schemas, input tables, JSON parsing and table storage."""
