"""Specifications of the warehouse tables that the jobs maintain."""

from placeflow.plans.crawls import current_places
from placeflow.plans.latest import (
    newest_lines,
    make_union_resolver,
    rescored,
    summed_sightings,
)
from placeflow.plans.waiting import newest_queues
from placeflow.schemas import (
    HOUR_COLUMNS,
    INPUT_SCHEMAS,
    MAP_SCHEMA,
    PLACE_SCHEMA,
    PLACE_FEATURES_SCHEMA,
    RATING_TYPE,
    SCORE_COLUMNS,
)
from placeflow.sources.warehouse import TableSpec

# Store scores as doubles so that neither computed scores nor the app's 15-digit decimals lose precision.
_SCORE_SCHEMA = dict.fromkeys(SCORE_COLUMNS, "double")
_LINE_SOURCE_SCHEMA = {"file_name": "string", "line_no": "bigint", "file_date": "date"}

SEARCH_CALLS = TableSpec(
    "search_calls",
    INPUT_SCHEMAS["search_pages"] | {"fetch_error": "string", "attempts": "int"},
    by_day="crawl_date",
    spread_by="request_id",
)
PAGE_FETCHES = TableSpec(
    "page_fetches",
    INPUT_SCHEMAS["place_pages"] | {"attempts": "int"},
    by_day="crawl_date",
    spread_by="fetch_id",
)

RAW_PLACES = TableSpec("raw_places", PLACE_SCHEMA)
ACCEPTED_LINES = TableSpec(
    "accepted_lines",
    _LINE_SOURCE_SCHEMA | PLACE_SCHEMA,
    ("file_name", "line_no"),
    by_day="file_date",
    spread_by="line_no",
)
QUARANTINE = TableSpec(
    "quarantine",
    _LINE_SOURCE_SCHEMA | {"reason": "string", "line": "string"},
    ("file_name", "line_no"),
    by_day="file_date",
)

_METRICS_SCHEMA = {
    "current_visitors": "double",
    "waiting": "int",
    **_SCORE_SCHEMA,
    "calculation_timestamp": "timestamp",
}
FEATURES = TableSpec(
    "features",
    {"id": "bigint", **PLACE_FEATURES_SCHEMA, "calculated_at": "timestamp"},
    ("id",),
    bucketed=True,
)
SCORES = TableSpec("scores", {"id": "bigint"} | _METRICS_SCHEMA, ("id",), bucketed=True)
SERVING = TableSpec("serving", {"id": "bigint"} | MAP_SCHEMA | _SCORE_SCHEMA)
# For scores written by the stream, `scored_at` and `reading_id` identify the source reading.
APP_PLACES = TableSpec(
    "app_places",
    INPUT_SCHEMAS["app_places"]
    | _SCORE_SCHEMA
    | {"scored_at": "timestamp", "reading_id": "bigint"},
    ("restaurant_id",),
    by_key=True,
    order=("restaurant_id",),
    resolve=rescored,
)

# The same pipeline stages for a crawl backlog, where a place may have several records per day.
_RECORD_KEY_SCHEMA = {"id": "bigint", "record_id": "bigint"}
BACKLOG_FEATURES = TableSpec(
    "backlog_features",
    _RECORD_KEY_SCHEMA | PLACE_FEATURES_SCHEMA,
    ("id",),
    bucketed=True,
)
BACKLOG_SCORES = TableSpec(
    "backlog_scores", _RECORD_KEY_SCHEMA | _METRICS_SCHEMA, ("id",), bucketed=True
)
BACKLOG_SERVING = TableSpec("backlog_serving", _RECORD_KEY_SCHEMA | SERVING.schema)
BACKLOG_PLACES = TableSpec(
    "backlog_places",
    INPUT_SCHEMAS["app_places"]
    | _SCORE_SCHEMA
    | {"published_from": "date", "upserts": "bigint"},
    ("restaurant_id",),
    by_key=True,
)

SEARCH_HISTORY = TableSpec(
    "search_history",
    {
        "user_id": "bigint",
        "session_no": "int",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "searches": "bigint",
        "places": "bigint",
        "new_places": "bigint",
        "last_restaurant_id": "bigint",
    },
    ("user_id", "session_no"),
    order=("user_id", "session_no"),
)

CRAWL_ARCHIVE = TableSpec(
    "crawl_archive", INPUT_SCHEMAS["place_raw"], by_day="update_time"
)
SCORE_ARCHIVE = TableSpec(
    "score_archive", INPUT_SCHEMAS["waiting_readings"], by_day="calculation_timestamp"
)

DASHBOARD_PLACES = TableSpec("dashboard_places", {"id": "bigint"} | MAP_SCHEMA)
VISITORS_BY_CATEGORY = TableSpec(
    "visitors_by_category",
    {"id": "bigint", **dict.fromkeys(HOUR_COLUMNS, "smallint"), "category": "string"},
)
WAITING_PER_RATING = TableSpec(
    "waiting_per_rating",
    {
        name: MAP_SCHEMA[name]
        for name in [
            "category",
            "region",
            "rating",
            "waiting",
            *SCORE_COLUMNS,
            "cluster",
        ]
    },
)

WAITING_EVENTS = TableSpec(
    "waiting_events",
    {
        "event_id": "string",
        "restaurant_id": "bigint",
        "waiting_count": "int",
        "measured_at": "timestamp",
    },
    ("event_id",),
    by_day="measured_at",
)
WAITING_DAILY = TableSpec(
    "waiting_daily",
    {
        "snapshot_date": "date",
        "restaurant_id": "bigint",
        "avg_waiting": "double",
        "max_waiting": "int",
        "waiting_event_count": "bigint",
    },
    ("snapshot_date", "restaurant_id"),
    by_day="snapshot_date",
)
RATING_HISTORY = TableSpec(
    "rating_history",
    {
        "rating_history_id": "string",
        "restaurant_id": "bigint",
        "prev_rating": RATING_TYPE,
        "new_rating": RATING_TYPE,
        "changed_at": "date",
        "rating_diff": "decimal(4,1)",
        "written_in": "int",
    },
    ("rating_history_id",),
    by_day="changed_at",
    spread_by="restaurant_id",
)
NAME_HISTORY = TableSpec(
    "name_history",
    {
        "name_history_id": "string",
        "restaurant_id": "bigint",
        "prev_name": "string",
        "new_name": "string",
        "changed_at": "date",
        "written_in": "int",
    },
    ("name_history_id",),
    by_day="changed_at",
    spread_by="restaurant_id",
)
HISTORY_RUNS = TableSpec(
    "history_runs",
    {
        "run_no": "int",
        "model": "string",
        "row_count": "bigint",
        "place_count": "bigint",
        "newest_day": "date",
    },
    ("run_no", "model"),
)
# Row counts per place and history table: in total, and for the closed days before the table's latest day.
HISTORY_TALLIES = TableSpec(
    "history_tallies",
    {
        "model": "string",
        "restaurant_id": "bigint",
        "closed_rows": "bigint",
        "all_rows": "bigint",
    },
)

READING_HISTORY = TableSpec(
    "reading_history",
    INPUT_SCHEMAS["waiting_readings"] | {"written_in": "int"},
    ("id", "calculation_timestamp"),
    by_day="calculation_timestamp",
    order=("calculation_timestamp",),
)
_QUEUE_SCHEMA = {
    "id": "bigint",
    "calculation_timestamp": "timestamp",
    "reading_id": "bigint",
    "waiting": "int",
}
QUEUE_LOG = TableSpec(
    "queue_log",
    _QUEUE_SCHEMA | {"previous_waiting": "int"},
    ("id", "calculation_timestamp"),
    by_day="calculation_timestamp",
    order=("id",),
)
# Queue log changes from the latest batch. They are staged here first, then applied to all other tables.
CHANGED_STEPS = TableSpec(
    "changed_steps", QUEUE_LOG.schema | {"was_event": "boolean", "old_waiting": "int"}
)
NEWEST_QUEUES = TableSpec(
    "newest_queues",
    _QUEUE_SCHEMA,
    ("id",),
    by_key=True,
    resolve=make_union_resolver(newest_queues),
)
# The latest reading per place as of the event table's high-water mark.
QUEUES_AT_MARK = TableSpec(
    "queues_at_mark", _QUEUE_SCHEMA, ("id",), resolve=make_union_resolver(newest_queues)
)
EVENT_CHANGES = TableSpec(
    "event_changes",
    {
        "run_no": "int",
        "event_id": "string",
        "action": "string",
        "restaurant_id": "bigint",
        "measured_at": "timestamp",
        "old_count": "int",
        "new_count": "int",
    },
)
QUEUED_SKETCHES = TableSpec(
    "queued_sketches", {"local_day": "date", "sketch": "binary"}, ("local_day",)
)

LATEST_PLACES = TableSpec(
    "latest_places",
    PLACE_SCHEMA | _LINE_SOURCE_SCHEMA,
    ("id",),
    by_key=True,
    resolve=make_union_resolver(newest_lines),
)
LATEST_FEATURES = TableSpec(
    "latest_features",
    {
        "id": "bigint",
        "update_time": "date",
        **PLACE_FEATURES_SCHEMA,
        "record_id": "bigint",
    },
    ("id",),
    by_key=True,
    resolve=make_union_resolver(current_places),
)
DISCOVERIES = TableSpec(
    "discoveries",
    {
        "id": "bigint",
        "sightings": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "first_query": "string",
        "is_new": "boolean",
        "first_request": "bigint",
    },
    ("id",),
    by_key=True,
    resolve=make_union_resolver(summed_sightings),
)
COUNTED_READINGS = TableSpec(
    "counted_readings",
    {"reading_id": "bigint", "loaded_at": "timestamp"},
    by_day="loaded_at",
)
REGION_WAITING = TableSpec(
    "region_waiting",
    {
        "hour_start": "timestamp",
        "region": "string",
        "readings": "bigint",
        "queued": "bigint",
        "avg_waiting": "double",
        "max_waiting": "int",
        "known": "bigint",
        "total_waiting": "bigint",
    },
    ("hour_start", "region"),
    by_day="hour_start",
)
FAILURE_COUNTS = TableSpec(
    "failure_counts",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "dag_id": "string",
        "failed_tasks": "bigint",
        "first_failure": "timestamp",
        "last_failure": "timestamp",
    },
    ("window_start", "dag_id"),
    by_day="window_start",
)
FAILED_RUN_TASKS = TableSpec(
    "failed_run_tasks",
    {
        "task_run_id": "bigint",
        "run_id": "bigint",
        "label": "string",
        "run_time": "string",
        "task_time": "string",
    },
)
