"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardflow.jobs import (
    audits,
    changes,
    kpis,
    learning,
    profiling,
    publishing,
    reports,
    steps,
)
from wardflow.streaming import encounters, feed, tracking
from wardflow.streaming.job import StreamJob

# Every public function defined in these modules is registered as a job.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        profiling,
        steps,
        publishing,
        kpis,
        audits,
        changes,
        reports,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each job name to (input table that defines the landing directory's schema, job factory).
STREAM_JOBS: dict[str, tuple[str, Callable[..., StreamJob]]] = {
    "stream_bronze_ingest": ("encounter_feed", feed.land_bronze),
    "stream_encounter_upsert": ("encounter_feed", feed.track_latest_versions),
    "stream_feed_monitor": ("encounter_feed", feed.monitor_feed),
    "stream_clean_dedup": ("raw_encounters", encounters.clean_and_deduplicate),
    "stream_daily_kpis": ("raw_encounters", encounters.track_daily_activity),
    "stream_readmission_alerts": ("raw_encounters", encounters.track_readmissions),
    "stream_kpi_results": ("raw_encounters", encounters.track_kpis),
    "stream_arrival_outcomes": ("flow_events", tracking.track_arrival_outcomes),
    "stream_front_door_windows": ("flow_events", tracking.track_front_door),
}
