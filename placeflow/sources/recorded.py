"""Replay recorded service responses to simulate a crawl's pagination, timeouts and retries offline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from placeflow.operators.dedupe import first_per_key
from placeflow.operators.reuse import materialize_partitioned
from placeflow.sources.web import Pace

TIMED_OUT = "timed out"
_CALL_KEY_COLUMNS = ["kind", "request", "page"]


class RecordedCalls:
    """Simulate service calls by joining requests to the recorded responses in `service_answers`.

    An attempt succeeds if its latest recorded response has no error and arrived within the timeout. An attempt with
    no recorded response counts as a timeout. A call returns its first successful response, or its last attempt's error.

    First pages make up most of the data and are resolved on demand. Later pages are resolved up front and materialized,
    partitioned by page, so each page of a crawl reads only its own partition.
    """

    def __init__(self, responses: DataFrame, rate_limit: Pace, fetched_at: Column):
        self.pace = rate_limit
        self.fetched_at = fetched_at
        self._answers = responses
        self._later = materialize_partitioned(
            self._outcomes(responses.filter("page > 1"), _CALL_KEY_COLUMNS), "page"
        )

    @property
    def last_page(self) -> int:
        """The highest page number for which any call has a response, or 0 if there is none."""
        max_page = self._later.agg(F.max("page")).first()[0]
        return (
            max_page
            or self._outcomes(self._answers, _CALL_KEY_COLUMNS)
            .agg(F.max("page"))
            .first()[0]
            or 0
        )

    def searches(self, requests_df: DataFrame, page: int) -> DataFrame:
        return self._answered(requests_df, "search", col("query"), page).drop(
            "chart_png"
        )

    def places(self, requests_df: DataFrame) -> DataFrame:
        return self._answered(
            requests_df, "place", col("id").cast("string"), 1
        ).withColumnRenamed("body", "html")

    def _outcomes(self, responses: DataFrame, key_columns: list[str]) -> DataFrame:
        """Return the final response for each call, identified by `key_columns`. Calls that end in a timeout are omitted."""
        attempts_df = responses.filter(col("attempt").between(1, self.pace.attempts))
        latest_df = first_per_key(
            attempts_df, [*key_columns, "attempt"], [desc("answer_id")]
        )
        within_timeout_df = latest_df.filter(
            col("delay_ms") <= 1000 * self.pace.time_limit
        )
        terminal_df = within_timeout_df.filter(
            col("error").isNull() | (col("attempt") == self.pace.attempts)
        )
        return first_per_key(terminal_df, key_columns, ["attempt"])

    def _answered(
        self, requests_df: DataFrame, kind: str, join_key: Column, page: int
    ) -> DataFrame:
        response_filter = (col("kind") == kind) & (col("page") == page)
        # Deduplicating first pages by request alone leaves them already partitioned and sorted on the join key.
        responses = (
            self._later.filter(response_filter)
            if page > 1
            else self._outcomes(self._answers.filter(response_filter), ["request"])
        )
        # Force a sort-merge join to avoid a broadcast: response bodies are far larger than their on-disk size suggests.
        responses = responses.drop("kind", "page").hint("merge")
        error = when(col("attempt").isNull(), TIMED_OUT).otherwise(col("error"))
        return requests_df.join(responses, join_key == col("request"), "left").select(
            *requests_df.columns,
            *(
                when(error.isNull(), col(name)).alias(name)
                for name in ("body", "chart_png")
            ),
            error.alias("fetch_error"),
            coalesce("attempt", lit(self.pace.attempts)).alias("attempts"),
            self.fetched_at.alias("fetched_at"),
        )
