"""Tests for readers, tables and sinks."""
