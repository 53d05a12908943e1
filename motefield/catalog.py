"""Registry of built-in queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motefield.plans.air import queries as air
from motefield.plans.dashboard import queries as dashboard
from motefield.plans.feed import queries as feed
from motefield.plans.fleet import queries as fleet
from motefield.plans.loadtest import queries as loadtest
from motefield.plans.models import queries as models
from motefield.plans.sensors import queries as sensors
from motefield.plans.store import queries as store
from motefield.streaming import queries as streaming
from motefield.streaming.air import LiveDailyIndex, LiveMap
from motefield.streaming.feed import LiveWindowMeans, ReadingVerdicts, SilenceNotices
from motefield.streaming.fleet import LiveFleetMeans, LiveInstanceStates
from motefield.streaming.job import StreamJob
from motefield.streaming.loadtest import LiveApdex, SlowRequestContext
from motefield.streaming.sampler import FleetSampler
from motefield.streaming.scaling import LiveScalingDecisions

# Each query takes a SparkSession and a data directory and returns a DataFrame.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        feed,
        store,
        dashboard,
        air,
        sensors,
        models,
        fleet,
        loadtest,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}

# Each job is constructed with a SparkSession and a directory for its checkpoints and tables.
LIVE_JOBS: dict[str, type[StreamJob]] = {
    "reading_verdicts": ReadingVerdicts,
    "silent_sensors": SilenceNotices,
    "window_means": LiveWindowMeans,
    "map": LiveMap,
    "daily_index": LiveDailyIndex,
    "instance_states": LiveInstanceStates,
    "fleet_means": LiveFleetMeans,
    "fleet_sampler": FleetSampler,
    "scaling_decisions": LiveScalingDecisions,
    "apdex": LiveApdex,
    "slow_requests": SlowRequestContext,
}
