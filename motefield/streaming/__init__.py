"""Streaming jobs. Each produces the same result regardless of batch boundaries and resumes after a restart."""
