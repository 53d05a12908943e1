"""Tests for the batch jobs."""
