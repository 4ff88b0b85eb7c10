"""Data I/O: input tables, payload decoders, CSV files, merged tables and scratch storage."""
