"""Batch jobs, organised by domain.

Each package contains DataFrame transformation modules, a ``queries`` module that runs them on a data directory,
and an ``sql`` directory with independent reference queries used by the tests.
"""
