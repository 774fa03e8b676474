"""Run one day's crawl: search, then fetch the page of every restaurant found."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from placeflow.operators.reuse import materialize
from placeflow.plans.search import (
    PAGE_SIZE,
    parse_responses,
    restaurant_list,
    search_hits,
    search_seeds,
)
from placeflow.sources.tables import PAGE_FETCHES, SEARCH_CALLS
from placeflow.sources.warehouse import Table, Warehouse
from placeflow.sources.web import ApiClient

log = logging.getLogger(__name__)


def crawl_day(
    warehouse: Warehouse,
    districts: DataFrame,
    keywords: DataFrame,
    client: ApiClient,
    day: date,
    max_pages: int,
) -> tuple[DataFrame, DataFrame]:
    """Store and return the day's search responses and place pages, in the format that `collect_days` expects.

    A search is paginated only while it has more results. Responses are committed after each page number, and a
    restart skips requests that are already stored. The next requests are derived from the responses just written,
    which avoids rescanning the full plan and all earlier responses for each page of the few long searches.
    """
    responses = warehouse.table(SEARCH_CALLS)
    fetches = warehouse.table(PAGE_FETCHES)
    seeds = (
        search_seeds(districts, keywords)
        .groupBy("query", "page_size")
        .agg(F.min("call_no").alias("search_no"))
    )
    seeds = materialize(seeds.withColumn("crawl_date", lit(day)))
    stored_responses = _read_crawl_day(responses, day)
    last_stored_page = stored_responses.agg(F.max("page")).first()[0] or 0

    def build_requests(page: int) -> DataFrame:
        return seeds.withColumns(
            {"page": lit(page), "request_id": (col("search_no") - 1) * max_pages + page}
        )

    pending = build_requests(1)
    for page in range(1, max_pages + 1):
        previous_snapshot = responses.snapshot()
        is_resumed = page <= last_stored_page
        if is_resumed:
            pending = pending.join(
                stored_responses.filter(col("page") == page), "query", "anti"
            )
        call_count = responses.append(client.searches(pending, page))
        log.info("made %d calls for page %d", call_count, page)
        if is_resumed:
            # The interrupted run may have used a different plan, so only continue searches in the current one.
            next_requests = _next_page_calls(
                _read_crawl_day(responses, day).filter(col("page") == page)
            )
            pending = build_requests(page + 1).join(next_requests, "query", "semi")
        elif call_count:
            pending = _next_page_calls(responses.added_after(previous_snapshot))
        else:
            break

    unfetched = restaurant_list(search_hits(_read_crawl_day(responses, day))).join(
        _read_crawl_day(fetches, day), "id", "anti"
    )
    pending = unfetched.select(
        xxhash64("crawl_date", "id").alias("fetch_id"), "id", "crawl_date"
    )
    log.info("fetched %d place pages", fetches.append(client.places(pending)))
    return _read_crawl_day(responses, day), _read_crawl_day(fetches, day)


def build_call_log(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per search call and page fetch, with its outcome and response size."""
    outcome_cols = ["crawl_date", "attempts", "fetch_error"]
    searches = responses.selectExpr(
        "'search' kind",
        "query request",
        "page",
        *outcome_cols,
        "octet_length(body) bytes"
    )
    return searches.union(
        fetches.selectExpr(
            "'place'", "string(id)", "1", *outcome_cols, "octet_length(html)"
        )
    )


def _next_page_calls(responses: DataFrame) -> DataFrame:
    """Build the next-page request for each response that has results and is not the last page of its search."""
    # A filter would be pushed down below the parsing step and reparse each body for every field in the predicate.
    next_page = explode(
        when(expr("array_size(documents) > 0 and not is_end"), array(col("page") + 1))
    )
    next_requests = parse_responses(responses).select(
        "crawl_date", "query", "request_id", next_page.alias("page")
    )
    return next_requests.withColumns(
        {"request_id": col("request_id") + 1, "page_size": lit(PAGE_SIZE)}
    )


def _read_crawl_day(table: Table, day: date) -> DataFrame:
    return table.read(since=day).filter(col("crawl_date") == day)
