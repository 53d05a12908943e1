"""Data input and output: explicit schemas, readers, tables and sinks."""
