"""Run the jobs and queries of the restaurant map. A scheduler calls one command per task."""

import argparse
import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from placeflow.functions.clock import to_local
from placeflow.jobs import backfill, serve, training
from placeflow.jobs.alerts import check_health
from placeflow.jobs.archive import archive_refresh
from placeflow.jobs.backlog import publish_backlog
from placeflow.jobs.crawl import crawl_day
from placeflow.jobs.history import update_history
from placeflow.jobs.weekly import STAGES, WeeklyRefresh
from placeflow.models.clusters import ClusterModel
from placeflow.plans.serving import build_app_extract
from placeflow.queries.catalog import discover_queries
from placeflow.session import build_session
from placeflow.sources import tables
from placeflow.sources.app_database import AppDatabase
from placeflow.sources.files import Location
from placeflow.sources.inputs import input_path, read_input
from placeflow.sources.warehouse import Warehouse
from placeflow.sources.web import HttpService, LiveApiClient, Pace
from placeflow.streaming import alerts, places, readings
from placeflow.streaming.batches import run_available_now
from placeflow.streaming.feeds import read_landing_stream

# Where an input that is not in the input folder comes from: the tables that `crawl` and `archive` fill.
SOURCE_TABLES = {
    "search_pages": tables.SEARCH_CALLS,
    "place_pages": tables.PAGE_FETCHES,
    "place_raw": tables.CRAWL_ARCHIVE,
    "waiting_readings": tables.SCORE_ARCHIVE,
}


class JobContext:
    """The session, warehouse and inputs that the options of a job name."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session(options.master)
        self.warehouse = Warehouse(self.spark, options.warehouse, options.buckets)

    def table(self, name: str) -> DataFrame:
        is_given = Location(self.spark, input_path(self.options.data, name)).exists()
        if (
            not is_given
            and name in SOURCE_TABLES
            and self.warehouse.table(SOURCE_TABLES[name]).exists()
        ):
            return self.warehouse.read(SOURCE_TABLES[name])
        return read_input(self.spark, self.options.data, name)

    def stream(self, name: str) -> DataFrame:
        return read_landing_stream(
            self.spark,
            input_path(self.options.data, name),
            name,
            self.options.files_per_batch,
        )

    def model(self) -> ClusterModel:
        return ClusterModel.load(self.spark, self.options.model or self.options.data)


TRAINING_JOBS: dict[str, Callable] = {
    "clusters": lambda run: training.train_clusters(
        run.warehouse, run.table("place_raw")
    ),
    "refit": lambda run: training.refit_clusters(
        run.warehouse, run.table("place_raw"), run.model()
    ),
    "cluster_count": lambda run: training.select_cluster_count(
        run.warehouse, run.table("place_raw"), run.model().scaler
    ),
    "categories": lambda run: training.train_categories(
        run.warehouse, run.table("place_raw")
    ),
    "forecast": lambda run: training.train_forecast(
        run.warehouse,
        run.table("waiting_readings"),
        run.options.run_time - timedelta(days=7),
    ),
}
STREAMING_JOBS: dict[str, Callable] = {
    "waiting_events": lambda run: readings.waiting_events(
        run.warehouse, run.stream("waiting_readings")
    ),
    "region_waiting": lambda run: readings.region_waiting(
        run.warehouse, run.stream("waiting_readings"), run.table("app_places")
    ),
    "publish_scores": lambda run: readings.publish_scores(
        run.warehouse, run.stream("waiting_readings"), run.table("app_places")
    ),
    "day_files": lambda run: places.day_files(
        run.warehouse, run.stream("day_file_lines")
    ),
    "features": lambda run: places.features(
        run.warehouse, run.stream("place_raw"), run.model()
    ),
    "discoveries": lambda run: places.discoveries(
        run.warehouse, run.stream("search_pages"), run.table("app_places")
    ),
    "failure_counts": lambda run: alerts.failure_counts(
        run.warehouse, run.stream("task_runs")
    ),
    "failed_run_tasks": lambda run: alerts.failed_run_tasks(
        run.warehouse, run.stream("job_runs"), run.stream("task_runs")
    ),
}


def queries(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:28}{function.__doc__}")


def query(options: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them."""
    result = discover_queries()[options.name](
        build_session(options.master), options.data
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def crawl(options: argparse.Namespace) -> None:
    """Search for every district and word, and fetch the pages of the restaurants found."""
    run = JobContext(options)
    service = HttpService(
        options.search_url, options.page_url, options.chart_url, options.headers
    )
    day = to_local(options.run_time).date()
    calls = LiveApiClient(service, Pace(options.connections))
    crawl_day(
        run.warehouse,
        run.table("districts"),
        run.table("search_words"),
        calls,
        day,
        options.pages,
    )


def refresh(options: argparse.Namespace) -> str | None:
    """Take the day's crawl through to the app table, resuming after a stop."""
    run = JobContext(options)
    job = WeeklyRefresh(
        run.warehouse,
        run.table,
        options.model or options.data,
        options.run_time,
        options.seed,
    )
    counts = (
        {options.stage: getattr(job, options.stage)()} if options.stage else job.run()
    )
    print(*(f"{stage}: {count} rows" for stage, count in counts.items()), sep="\n")
    return None if all(counts.values()) else "a stage yielded no rows"


def backlog(options: argparse.Namespace) -> None:
    """Publish every loaded crawl that has not been published yet, oldest first."""
    run = JobContext(options)
    publish_backlog(
        run.warehouse,
        run.table("place_raw"),
        run.table("app_places"),
        run.model(),
        options.run_time,
    )


def export(options: argparse.Namespace) -> None:
    """Upsert the serving table into the app's database."""
    rows = build_app_extract(
        JobContext(options).warehouse.read(tables.SERVING)
    ).withColumnRenamed("restaurant_id", options.key)
    if not rows.isEmpty():
        AppDatabase(options.url, options.properties).upsert(
            rows, options.table, options.key
        )


def archive(options: argparse.Namespace) -> None:
    """Keep the present raw and score tables as input for the history jobs."""
    archive_refresh(JobContext(options).warehouse, datetime.now(UTC))


def history(options: argparse.Namespace) -> None:
    """Extend the four history tables from their high-water marks."""
    run = JobContext(options)
    sources = run.table("waiting_readings"), run.table("place_raw")
    update_history(run.warehouse, *sources, options.run_no, options.full_refresh)


def repair(options: argparse.Namespace) -> None:
    """Store new readings, and repair the four history tables for late and corrected rows."""
    run = JobContext(options)
    backfill.upsert_readings(
        run.warehouse, run.table("waiting_readings"), options.run_no
    )
    backfill.repair_waiting_history(
        run.warehouse, run.table("waiting_readings"), options.run_no
    )
    backfill.repair_place_history(run.warehouse, run.table("place_raw"), options.run_no)


def dashboards(options: argparse.Namespace) -> None:
    """Rebuild the dashboard tables."""
    run = JobContext(options)
    serve.refresh_dashboards(
        run.warehouse,
        run.table("place_raw"),
        run.table("waiting_readings"),
        run.model(),
    )


def health(options: argparse.Namespace) -> None:
    """Write an alert if jobs have failed or run too long, and print its folder."""
    run = JobContext(options)
    if folder := check_health(
        run.warehouse, run.table("job_runs"), run.table("task_runs"), options.run_time
    ).folder:
        print(folder)


def train(options: argparse.Namespace) -> None:
    """Save a new version of a model."""
    TRAINING_JOBS[options.name](JobContext(options))


def stream(options: argparse.Namespace) -> None:
    """Process the files that have landed in the input folders since the last time."""
    job = STREAMING_JOBS[options.name](JobContext(options))
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def leftovers(options: argparse.Namespace) -> None:
    """Print the table folders and day files that are no longer in use."""
    for folder in JobContext(options).warehouse.leftovers():
        print(folder)


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    data, warehouse, model, clock = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables and models"
    )
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="parts of each new per-place table (default: one per core)",
    )
    model.add_argument(
        "--model", help="folder of the cluster model (default: the input folder)"
    )
    clock.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time, UTC unless it says so",
    )
    parser = argparse.ArgumentParser(prog="placeflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            parents=parents,
        )
        added.set_defaults(action=action)
        return added

    command(queries)
    added = command(query, data)
    added.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    added.add_argument("--out", help="new folder for the result as Parquet")
    added = command(crawl, data, warehouse, clock)
    added.add_argument("--search-url", required=True)
    added.add_argument(
        "--page-url", required=True, help="address of a place's page, with {id} in it"
    )
    added.add_argument(
        "--chart-url",
        required=True,
        help="address of a place's chart image, with {id} in it",
    )
    added.add_argument(
        "--headers",
        type=_json_file,
        default={},
        help="JSON file of headers for the search service",
    )
    added.add_argument("--pages", type=int, default=1, help="most pages per search")
    added.add_argument("--connections", type=int, default=Pace.connections)
    added = command(refresh, data, warehouse, model, clock)
    added.add_argument("--stage", choices=STAGES, help="run only this stage")
    added.add_argument(
        "--seed",
        type=int,
        help="draw the queues instead of taking their expected length",
    )
    command(backlog, data, warehouse, model, clock)
    added = command(export, warehouse)
    added.add_argument("--url", required=True, help="JDBC address")
    added.add_argument("--table", required=True)
    added.add_argument(
        "--key", default="restaurant_id", help="name of the table's key column"
    )
    added.add_argument(
        "--properties",
        type=_json_file,
        default={},
        help="JSON file with user and password",
    )
    command(archive, warehouse)
    added = command(history, data, warehouse)
    added.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="rises from run to run; a retry keeps it",
    )
    added.add_argument(
        "--full-refresh", action="store_true", help="rebuild the tables from all rows"
    )
    added = command(repair, data, warehouse)
    added.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="rises from run to run; a retry keeps it",
    )
    command(dashboards, data, warehouse, model)
    command(health, data, warehouse, clock)
    command(train, data, warehouse, model, clock).add_argument(
        "name", choices=TRAINING_JOBS
    )
    added = command(stream, data, warehouse, model)
    added.add_argument("name", choices=STREAMING_JOBS)
    added.add_argument("--files-per-batch", type=int, default=1000)
    added.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '10 minutes'",
    )
    command(leftovers, warehouse)
    return parser


def main(arguments: list[str] | None = None) -> str | None:
    """Returns what went wrong, if anything, for use as the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placeflow").setLevel(logging.INFO)
    return options.action(options)
