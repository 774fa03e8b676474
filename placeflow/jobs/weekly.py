"""Run the end-to-end pipeline for one day, from raw responses to the app table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placeflow.functions.clock import to_micros, to_local
from placeflow.jobs import serve
from placeflow.jobs.collect import collect_days
from placeflow.jobs.load import load_day
from placeflow.models.clusters import ClusterModel
from placeflow.plans.crawls import current_places, with_record_ids
from placeflow.sources import tables
from placeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("collect", "load", "features", "scores", "serving", "publish")


@dataclass(frozen=True)
class WeeklyRefresh:
    """A refresh identified by its run time. Each stage is a method that can run on its own and returns its row count.

    `inputs` returns an input table by name. Without a `seed`, expected queue lengths are used.
    """

    warehouse: Warehouse
    inputs: Callable[[str], DataFrame]
    model_dir: str
    run_time: datetime
    seed: int | None = None

    def run(self) -> dict[str, int]:
        """Run the pending stages. A stage that fails or produces no rows stops the run and is not marked complete."""
        row_counts = {}
        for stage in STAGES:
            success_marker = (
                self.warehouse.root
                / f"refreshes/{to_micros(self.run_time)}/{stage}.json"
            )
            if success_marker.exists():
                row_counts[stage] = success_marker.read_record()["rows"]
                continue
            row_counts[stage] = getattr(self, stage)()
            log.info("stage %s of %s gave %d rows", stage, self.day, row_counts[stage])
            if not row_counts[stage]:
                break
            success_marker.create_record({"rows": row_counts[stage]})
        return row_counts

    @property
    def day(self) -> date:
        return to_local(self.run_time).date()

    def collect(self) -> int:
        is_run_day = col("crawl_date") == self.day
        responses, pages = (
            self.inputs(name).filter(is_run_day)
            for name in ("search_pages", "place_pages")
        )
        return collect_days(responses, pages, self.warehouse.day_files).written

    def load(self) -> int:
        return load_day(self.warehouse, self.warehouse.day_files, self.day)

    def features(self) -> int:
        model = ClusterModel.load(self.warehouse.spark, self.model_dir)
        return serve.refresh_features(
            self.warehouse, self._raw_places(), model, self.run_time
        )

    def scores(self) -> int:
        return serve.refresh_scores(
            self.warehouse,
            self.warehouse.read(tables.FEATURES),
            self.run_time,
            self.seed,
        )

    def serving(self) -> int:
        clusters = self.warehouse.read(tables.FEATURES).select("id", "cluster")
        places = current_places(self._raw_places()).join(clusters, "id", "left")
        return serve.refresh_serving(
            self.warehouse, places, self.warehouse.read(tables.SCORES)
        )

    def publish(self) -> int:
        serve.bootstrap_app_places(self.warehouse, self.inputs("app_places"))
        return serve.publish(self.warehouse, self.warehouse.read(tables.SERVING))

    def _raw_places(self) -> DataFrame:
        return with_record_ids(self.warehouse.read(tables.RAW_PLACES))
