"""Health monitoring for scheduled jobs, based on the scheduler's job and task run records."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from placeflow.functions.clock import (
    SECOND,
    timestamp_lit,
    local_monday,
    format_local,
    to_micros,
    micros_between,
)
from placeflow.functions.values import floor_div
from placeflow.operators.reuse import materialize
from placeflow.operators.sequence import Sequence, descending

# Health check interval, lookback window for failures, and the duration at which a run counts as long-running.
CHECK_INTERVAL = timedelta(minutes=10)
LOOKBACK_WINDOW = timedelta(minutes=60)
LONG_RUN_THRESHOLD = timedelta(minutes=30)

SECTION_TITLES = {
    "failed_job": "Failed jobs",
    "failed_task": "Failed tasks",
    "long_running": "Long-running jobs",
}


def failed(runs: DataFrame) -> DataFrame:
    return runs.filter(col("state") == "failed")


def task_label() -> Column:
    return concat_ws(".", "dag_id", "task_id")


def build_health_report(
    job_runs: DataFrame,
    task_runs: DataFrame,
    now: datetime,
    lookback: timedelta = LOOKBACK_WINDOW,
    max_runtime: timedelta = LONG_RUN_THRESHOLD,
) -> DataFrame:
    """Build the alert rows: recent failures (newest first) and long-running jobs (oldest first)."""

    def build_section(
        name: str, runs: DataFrame, id_column: str, label: Column, time_column: str
    ) -> DataFrame:
        return runs.select(lit(name), id_column, label, time_column).toDF(
            "section", "source_id", "label", "time"
        )

    job_label, time = col("dag_id"), col("time")
    failures = build_section(
        "failed_job", failed(job_runs), "run_id", job_label, "logical_date"
    ).union(
        build_section(
            "failed_task", failed(task_runs), "task_run_id", task_label(), "start_date"
        )
    )
    running = build_section(
        "long_running",
        job_runs.filter("state = 'running'"),
        "run_id",
        job_label,
        "start_date",
    )
    recent = failures.filter(time >= timestamp_lit(now - lookback)).withColumn(
        "urgency", descending(unix_micros(time))
    )
    overdue = running.filter(time <= timestamp_lit(now - max_runtime)).withColumn(
        "urgency", unix_micros(time)
    )
    # Materialize because ranking scans its input several times, and these rows are few compared to the source logs.
    lines = Sequence.of(
        materialize(recent.union(overdue)),
        ["section"],
        [col("urgency"), col("source_id")],
    )
    ranked = lines.rank("line_no", salt_by="source_id").rows
    return ranked.select(
        "section",
        "line_no",
        "source_id",
        "label",
        format_local(time).alias("local_time"),
    )


def format_alert_lines(report: DataFrame) -> DataFrame:
    """Format the report as ordered text lines, with a title above each section."""
    position = array_position(lit(list(SECTION_TITLES)), col("section")).cast("int")
    title = when(
        col("line_no") == 1, element_at(lit(list(SECTION_TITLES.values())), position)
    )
    line = format_string("- %s at %s", "label", "local_time")
    return report.orderBy(position, "line_no").select(
        concat_ws("\n", title, line).alias("text")
    )


def health_replay(
    job_runs: DataFrame, task_runs: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the counts that each periodic health check from `start` to `end` would have reported.

    Each record counts towards a contiguous range of checks. It emits +1 at the start of that range and -1 after the
    end, and a running sum of these deltas gives the counts. This avoids a range join between records and checks.
    """
    interval_micros = to_micros(CHECK_INTERVAL)
    num_checks = (end - start) // CHECK_INTERVAL + 1
    counters = ["failed_jobs", "failed_tasks", "long_running"]

    def ceil_to_check(micros: Column) -> Column:
        return greatest(-floor_div(to_micros(start) - micros, interval_micros), lit(0))

    def build_deltas(
        counter: str, runs: DataFrame, since: Column, until: Column
    ) -> DataFrame:
        bounds = posexplode(array(ceil_to_check(since), ceil_to_check(until))).alias(
            "leaves", "check"
        )
        deltas = (
            f"{'1 - 2 * leaves' if name == counter else 0} as {name}_step"
            for name in counters
        )
        return (
            runs.filter(since < until)
            .select(bounds)
            .filter(col("check") < num_checks)
            .selectExpr("check", *deltas)
        )

    started = unix_micros("start_date")
    ended = unix_micros("end_date")
    lookback = to_micros(LOOKBACK_WINDOW) + 1
    running_end = when(col("state") == "running", to_micros(end) + 1)
    spine = job_runs.sparkSession.range(num_checks).selectExpr(
        "id as check", *(f"0 as {n}_step" for n in counters)
    )
    parts = [
        spine,
        build_deltas(
            "failed_jobs",
            failed(job_runs),
            ended,
            unix_micros("logical_date") + lookback,
        ),
        build_deltas("failed_tasks", failed(task_runs), ended, started + lookback),
        build_deltas(
            "long_running",
            job_runs,
            started + to_micros(LONG_RUN_THRESHOLD),
            coalesce(ended, running_end),
        ),
    ]
    net_deltas = (
        reduce(DataFrame.union, parts)
        .groupBy("check")
        .agg(*(expr(f"sum({n}_step) {n}_step") for n in counters))
    )
    timeline = Sequence.of(net_deltas, [], [col("check")], like=spine)
    return timeline.running_sum(
        **{name: col(f"{name}_step") for name in counters}
    ).rows.select(
        timestamp_micros(to_micros(start) + col("check") * interval_micros).alias(
            "checked_at"
        ),
        *counters,
        (greatest(*counters) > 0).alias("would_alert"),
    )


def job_reliability(job_runs: DataFrame) -> DataFrame:
    """Aggregate run counts, failures and durations per job and local week."""
    elapsed = micros_between("start_date", "end_date")
    duration = when(elapsed >= 0, elapsed)
    failure_count = count_if(col("state") == "failed")
    return job_runs.groupBy(
        "dag_id",
        local_monday(coalesce("start_date", "logical_date")).alias("week_start"),
    ).agg(
        count("*").alias("runs"),
        failure_count.alias("failed_runs"),
        try_divide(
            failure_count, count_if(col("state").isin("failed", "success"))
        ).alias("failure_rate"),
        (avg(duration) / SECOND).alias("avg_seconds"),
        (F.max(duration) / SECOND).alias("max_seconds"),
        count_if(duration >= to_micros(LONG_RUN_THRESHOLD)).alias("long_runs"),
    )


def failed_run_causes(job_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return the first failed task and the failed and blocked task counts for each failed run."""
    is_failure = col("state") == "failed"
    sort_key = when(
        is_failure, struct(isnull("start_date"), "start_date", "task_run_id")
    )
    cause = expr(
        "struct(task_id as cause_task, try_number as cause_tries, start_date as cause_started)"
    )
    tasks = task_runs.filter(col("state").isin("failed", "upstream_failed")).groupBy(
        "run_id"
    )
    tasks = tasks.agg(
        count_if(is_failure).alias("failed_tasks"),
        count_if(~is_failure).alias("blocked_tasks"),
        min_by(cause, sort_key).alias("cause"),
    )
    runs = (
        failed(job_runs)
        .join(tasks, "run_id", "left")
        .fillna(0, ["failed_tasks", "blocked_tasks"])
    )
    return runs.select("run_id", "dag_id", "failed_tasks", "blocked_tasks", "cause.*")


def job_outages(job_runs: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into outages, keyed by the next successful run."""
    finished = job_runs.filter(
        "state in ('failed', 'success') and start_date is not null"
    )
    run = struct("start_date", "run_id")
    newest_first = Sequence.of(
        finished,
        ["dag_id"],
        [descending(unix_micros("start_date")), descending("run_id")],
    )
    failures = failed(
        newest_first.last_known(recovery=when(col("state") == "success", run)).rows
    )
    outages = failures.groupBy("dag_id", "recovery").agg(
        F.min(run).alias("first"), count("*").alias("failed_runs")
    )
    return outages.select(
        col("first.run_id").alias("first_run_id"),
        "dag_id",
        col("first.start_date").alias("started_at"),
        "failed_runs",
        col("recovery.start_date").alias("recovered_at"),
        floor_div(
            micros_between("first.start_date", "recovery.start_date"), SECOND
        ).alias("outage_seconds"),
    )
