"""Time-series analysis of queue readings. The data may be skewed toward one place, so ordering uses `Sequence`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    unix_date,
    unix_micros,
    when,
)

from placeflow.functions.clock import (
    DAY,
    timestamp_lit,
    local_day,
    local_hour,
    to_micros,
    time_of_day,
    format_utc,
)
from placeflow.functions.values import surrogate_key
from placeflow.operators.reuse import materialize
from placeflow.operators.sequence import Sequence, descending
from placeflow.operators.skew import broadcast_or_salted_join, salted_join
from placeflow.plans.crawls import is_rated, deduplicate_crawls
from placeflow.schemas import TIMESTAMP_COLUMN

# 2^14 registers: a standard error of 0.8% in about 8 KB per day.
SKETCH_BITS = 14
QUEUE_COLUMNS = ["id", TIMESTAMP_COLUMN, "reading_id", "waiting"]

_EVENT_CONDITION = "(previous_waiting is null or waiting != previous_waiting) is true"


def settled_readings(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate by place and timestamp, keeping the latest correction's `columns`. Uses a plain hash aggregation."""
    return readings.groupBy("id", TIMESTAMP_COLUMN).agg(
        *(max_by(name, "reading_id").alias(name) for name in columns)
    )


def get_latest_readings(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Return the timestamp, `reading_id` and `columns` of the latest reading for each place."""
    latest = readings.groupBy("id").agg(
        F.max(struct(TIMESTAMP_COLUMN, "reading_id", *columns)).alias("newest")
    )
    return latest.select("id", "newest.*")


def newest_queues(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings, ["waiting"])


def _build_queue_sequence(
    readings: DataFrame,
    order_by: Column,
    like: DataFrame | None = None,
    chained: bool = False,
) -> Sequence:
    """Build a per-place sequence of deduplicated queue readings. `order_by` must be derived from the timestamp."""
    queues = readings.select(*QUEUE_COLUMNS)
    return Sequence.of(queues, ["id"], [order_by], like, chained).without_ties(
        desc("reading_id")
    )


def build_queue_transitions(
    readings: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the readings and add the place's previous queue length as `previous_waiting`."""
    return (
        _build_queue_sequence(readings, unix_micros(TIMESTAMP_COLUMN), like)
        .previous(previous_waiting=col("waiting"))
        .rows
    )


def changed_steps(
    incoming: DataFrame, transition_log: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the `build_queue_transitions` rows that incoming readings add or change: their own and their successors'.

    `was_event` and `old_waiting` hold each row's prior state. Only places with incoming readings are sorted, from their
    earliest incoming timestamp on, so `transition_log` need not go further back. The queue length before that point is
    the `previous_waiting` of the place's next logged reading or, if there is none, comes from its `latest` reading.
    """
    start_times = materialize(
        incoming.groupBy("id").agg(F.min(TIMESTAMP_COLUMN).alias("first"))
    )
    affected = broadcast_or_salted_join(
        transition_log, start_times, ["id"], salt_by=TIMESTAMP_COLUMN
    ).filter(col(TIMESTAMP_COLUMN) >= col("first"))
    affected = affected.select(
        *transition_log.columns,
        col("reading_id").alias("old_id"),
        col("waiting").alias("old_waiting"),
    )
    preceding = (
        latest.join(start_times, "id")
        .filter(col(TIMESTAMP_COLUMN) < col("first"))
        .drop("first")
    )
    combined = affected.unionByName(
        preceding.withColumn("is_earlier", lit(True)), allowMissingColumns=True
    )
    combined = combined.unionByName(
        incoming.select(*QUEUE_COLUMNS), allowMissingColumns=True
    )
    deduplicated = combined.groupBy("id", TIMESTAMP_COLUMN).agg(
        max_by("waiting", "reading_id").alias("waiting"),
        F.max("previous_waiting").alias("old_previous"),
        *(
            F.max(name).alias(name)
            for name in ("reading_id", "old_id", "old_waiting", "is_earlier")
        ),
    )
    baseline = (
        affected.groupBy("id")
        .agg(min_by("previous_waiting", TIMESTAMP_COLUMN).alias("waiting"))
        .join(start_times, "id")
    )
    baseline = baseline.selectExpr(
        "id",
        f"first - interval 1 microsecond as {TIMESTAMP_COLUMN}",
        "waiting",
        "true as is_earlier",
    )
    timeline = materialize(deduplicated.unionByName(baseline, allowMissingColumns=True))
    transitions = (
        Sequence.of(timeline, ["id"], [unix_micros(TIMESTAMP_COLUMN)])
        .previous(previous_waiting=col("waiting"))
        .rows
    )
    changed = transitions.filter(
        "is_earlier is null and not (reading_id <=> old_id and previous_waiting <=> old_previous)"
    )
    was_event = "old_id is not null and (old_previous is null or old_waiting != old_previous) is true"
    return changed.selectExpr(
        *QUEUE_COLUMNS, "previous_waiting", f"{was_event} as was_event", "old_waiting"
    )


def filter_change_events(steps: DataFrame) -> DataFrame:
    """Return an event for each transition where the queue length changed or the previous length is unknown."""
    return steps.filter(_EVENT_CONDITION).select(*_event_columns())


def _event_columns() -> list[Column]:
    return [
        surrogate_key(col("id"), format_utc(TIMESTAMP_COLUMN)).alias("event_id"),
        col("id").alias("restaurant_id"),
        col("waiting").alias("waiting_count"),
        col(TIMESTAMP_COLUMN).alias("measured_at"),
    ]


def waiting_events(readings: DataFrame) -> DataFrame:
    """Return all queue change events. A null after a number is not an event; any reading after a null is."""
    return filter_change_events(build_queue_transitions(readings))


def get_waiting_events_after(
    readings: DataFrame, high_water_mark: datetime
) -> DataFrame:
    """Return the events after `high_water_mark`. Of the older readings, only each place's latest is shuffled."""
    is_new = col(TIMESTAMP_COLUMN) > timestamp_lit(high_water_mark)
    new_readings = readings.filter(is_new).select(*QUEUE_COLUMNS)
    transitions = build_queue_transitions(
        new_readings.union(newest_queues(readings.filter(~is_new))), like=new_readings
    )
    return filter_change_events(transitions.filter(is_new))


def waiting_daily(events: DataFrame) -> DataFrame:
    """Aggregate events by place and local day. Events are weighted equally, regardless of duration."""
    return events.groupBy(
        local_day("measured_at").alias("snapshot_date"), "restaurant_id"
    ).agg(
        avg("waiting_count").alias("avg_waiting"),
        F.max("waiting_count").alias("max_waiting"),
        count("*").alias("waiting_event_count"),
    )


def event_changes(steps: DataFrame) -> DataFrame:
    """Derive event inserts, updates and deletes from `changed_steps`, with the `action` and the old and new counts."""
    is_event = expr(_EVENT_CONDITION)
    was_event = col("was_event")
    action = (
        when(is_event & ~was_event, "insert")
        .when(was_event & ~is_event, "delete")
        .when(is_event & expr("old_waiting is distinct from waiting"), "update")
    )
    return steps.filter(action.isNotNull()).select(
        *_event_columns(),
        action.alias("action"),
        when(was_event, col("old_waiting")).alias("old_count"),
        when(is_event, col("waiting")).alias("new_count"),
    )


def queue_episodes(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=90)
) -> DataFrame:
    """Return one row per continuous period in which a place had a queue."""
    ts_micros = unix_micros(TIMESTAMP_COLUMN)
    has_queue = col("waiting") > 0
    sequence = _build_queue_sequence(readings, ts_micros, chained=True).previous(
        queued_before=when(has_queue, ts_micros)
    )
    is_same_episode = (
        ts_micros - col("queued_before") <= to_micros(max_gap)
    ).eqNullSafe(True)
    episode_readings = sequence.last_known(
        started_at=when(~is_same_episode, col(TIMESTAMP_COLUMN))
    ).rows.filter(has_queue)
    return episode_readings.groupBy("id", "started_at").agg(
        F.max(TIMESTAMP_COLUMN).alias("ended_at"),
        count("*").alias("readings"),
        F.max("waiting").alias("peak_waiting"),
        min_by(TIMESTAMP_COLUMN, struct(descending("waiting"), TIMESTAMP_COLUMN)).alias(
            "peak_at"
        ),
    )


def compute_time_weighted_waiting(
    readings: DataFrame, ttl: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Compute the daily mean queue length, weighting each reading by the time until the next one, capped at `ttl`."""
    if ttl > timedelta(days=1):
        raise ValueError("a reading can hold for one day at most")
    ts_micros = unix_micros(TIMESTAMP_COLUMN)
    intervals = (
        _build_queue_sequence(readings, descending(ts_micros))
        .previous(next_time=ts_micros)
        .rows.filter("waiting is not null")
    )
    intervals = intervals.withColumn(
        "span", least(col("next_time") - ts_micros, lit(to_micros(ttl)))
    )
    same_day_micros = least("span", DAY - time_of_day(TIMESTAMP_COLUMN))
    segments = intervals.select(
        "*",
        posexplode(array(same_day_micros, col("span") - same_day_micros)).alias(
            "days_on", "piece"
        ),
    )
    by_day = segments.filter("piece > 0").groupBy(
        "id", date_add(local_day(TIMESTAMP_COLUMN), "days_on").alias("local_day")
    )
    return by_day.agg(
        F.sum("piece").alias("covered_micros"),
        expr("sum(double(waiting) * piece) / sum(piece) as avg_waiting"),
    )


def find_best_visit_hours(readings: DataFrame) -> DataFrame:
    """Find the open hours with the shortest and longest average queue for each place."""
    open_readings = settled_readings(readings, ["waiting", "current_visitors"])
    open_readings = open_readings.filter(
        "waiting is not null and current_visitors >= 1"
    )
    hourly_means = open_readings.groupBy(
        "id", local_hour(TIMESTAMP_COLUMN).alias("hour")
    ).agg(avg("waiting").alias("mean"))
    return hourly_means.groupBy("id").agg(
        count("*").cast("int").alias("hours_seen"),
        min_by("hour", struct("mean", "hour")).alias("quiet_hour"),
        F.min("mean").alias("quiet_waiting"),
        max_by("hour", struct("mean", descending("hour"))).alias("busy_hour"),
        F.max("mean").alias("busy_waiting"),
    )


def readings_as_of_crawl(
    readings: DataFrame, place_raw: DataFrame, columns: list[str]
) -> DataFrame:
    """As-of join each deduplicated reading to its place's latest crawl on or before that local day.

    Adds the crawl's `crawl_date` and `columns`. Uses a union and forward fill, so a reading matches at most one crawl.
    """
    keyed_readings = readings.withColumns(
        {
            "day": unix_date(local_day(TIMESTAMP_COLUMN)),
            "moment": time_of_day(TIMESTAMP_COLUMN),
        }
    )
    crawls = deduplicate_crawls(place_raw).select(
        "id",
        unix_date("update_time").alias("day"),
        lit(-1).alias("moment"),
        struct(col("update_time").alias("crawl_date"), *columns).alias("crawled"),
    )
    combined = keyed_readings.unionByName(crawls, allowMissingColumns=True)
    sequence = Sequence.of(
        combined, ["id"], [col("day"), col("moment")], like=keyed_readings
    )
    forward_filled = (
        sequence.without_ties(desc("reading_id")).last_known(crawl=col("crawled")).rows
    )
    return forward_filled.filter("crawled is null").select(
        "id", TIMESTAMP_COLUMN, "waiting", "crawl.*"
    )


def aggregate_waiting_by_rating_band(
    readings: DataFrame, place_raw: DataFrame
) -> DataFrame:
    """Average queue lengths by half-star band and hour, both over readings and with places weighted equally."""
    rating = col("rating")
    band = when(is_rated(rating), (floor(rating * 2) / 2).cast("decimal(3,1)"))
    valid_readings = readings_as_of_crawl(readings, place_raw, ["rating"]).filter(
        "waiting is not null"
    )
    place_totals = valid_readings.groupBy(
        band.alias("rating_band"),
        local_hour(TIMESTAMP_COLUMN).alias("local_hour"),
        "id",
    ).agg(count("*").alias("own_readings"), F.sum("waiting").alias("own_total"))
    return place_totals.groupBy("rating_band", "local_hour").agg(
        F.sum("own_readings").alias("readings"),
        count("*").alias("places"),
        expr("sum(own_total) / sum(own_readings) as avg_waiting"),
        expr("avg(own_total / own_readings) as avg_place_waiting"),
    )


def get_place_regions(app_places: DataFrame) -> DataFrame:
    return app_places.select(col("restaurant_id").alias("id"), "region")


def estimate_waiting_quantiles(readings: DataFrame, app_places: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 queue length per region and hour using mergeable summaries (rank error 0.001)."""
    valid_readings = settled_readings(readings, ["waiting"]).filter(
        "waiting is not null"
    )
    with_region = salted_join(
        valid_readings,
        get_place_regions(app_places),
        ["id"],
        "left",
        salt_by=TIMESTAMP_COLUMN,
        like=readings,
    )
    quantiles = with_region.groupBy(
        "region", local_hour(TIMESTAMP_COLUMN).alias("local_hour")
    ).agg(
        count("*").alias("readings"),
        percentile_approx("waiting", [0.5, 0.9, 0.99], 1000).alias("at"),
    )
    return quantiles.selectExpr(
        "region",
        "local_hour",
        "readings",
        "at[0] as p50",
        "at[1] as p90",
        "at[2] as p99",
    )


def build_queued_place_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the places that had a queue on each local day."""
    by_day = readings.filter("waiting > 0").groupBy(
        local_day(TIMESTAMP_COLUMN).alias("local_day")
    )
    return by_day.agg(hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))


def estimate_queued_places(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct counts of places with a queue from the daily sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) as age")
    estimates = exploded.groupBy(date_add("local_day", "age").alias("local_day")).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias("day_places"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_places"),
    )
    return estimates.filter("day_places is not null")


def summarize_history_by_day(history: DataFrame) -> DataFrame:
    """Summarize the reading history by local day, including the last run that wrote to each day."""
    return history.groupBy(local_day(TIMESTAMP_COLUMN).alias("local_day")).agg(
        count("*").alias("readings"),
        count_distinct("id").alias("places"),
        coalesce(F.sum("waiting"), lit(0)).alias("total_waiting"),
        F.max("written_in").alias("last_run"),
    )
