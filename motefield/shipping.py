"""Serialization of Python worker code for executors that do not have this package installed."""

from __future__ import annotations

import sys
from typing import TypeVar

from pyspark import cloudpickle

Shipped = TypeVar("Shipped")


def runs_on_executors(definition: Shipped) -> Shipped:
    """Register the definition's module for pickling by value, so tasks include it and its same-module dependencies."""
    cloudpickle.register_pickle_by_value(sys.modules[definition.__module__])
    return definition
