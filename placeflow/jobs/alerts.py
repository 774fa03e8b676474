"""The periodic health check."""

import logging
import uuid
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeflow.functions.clock import to_local
from placeflow.operators.reuse import materialize
from placeflow.plans.monitoring import (
    LONG_RUN_THRESHOLD,
    LOOKBACK_WINDOW,
    format_alert_lines,
    build_health_report,
)
from placeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Alert(NamedTuple):
    """Report lines and their output directory (None if healthy). Its files, sorted by name, form the alert text."""

    lines: DataFrame
    folder: str | None


def check_health(
    warehouse: Warehouse,
    job_runs: DataFrame,
    task_runs: DataFrame,
    now: datetime,
    lookback_window: timedelta = LOOKBACK_WINDOW,
    long_run_threshold: timedelta = LONG_RUN_THRESHOLD,
) -> Alert:
    """Write one alert for any failures within `lookback_window` of `now` or runs active for `long_run_threshold`."""
    report = materialize(
        build_health_report(
            job_runs, task_runs, now, lookback_window, long_run_threshold
        )
    )
    if report.isEmpty():
        return Alert(report, None)
    output_dir = f"{warehouse.root.path}/alerts/{to_local(now):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    format_alert_lines(report).write.text(output_dir)
    log.warning("jobs need attention, see %s", output_dir)
    return Alert(report, output_dir)
