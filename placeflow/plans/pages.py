"""Extract the rating, counts, photo and visit profile from fetched place pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    replace,
    size,
    transform,
    when,
)

from placeflow.functions.charts import extract_bar_heights
from placeflow.functions.markup import extract_page_fields
from placeflow.functions.text import number, trim_whitespace
from placeflow.functions.visits import interpolate_gaps, known_slots, zero_profile
from placeflow.operators.dedupe import first_per_key
from placeflow.operators.skew import ensure_parallelism
from placeflow.schemas import RATING_TYPE

# Labels of a page's review and blog counters, and the placeholder photo URL for a failed fetch.
REVIEW_TITLE = "후기"
BLOG_TITLE = "블로그"
FAILED_PHOTO_PLACEHOLDER = "None"

_FETCH_COLUMNS = ["crawl_date", "id", "fetch_id", "failed"]


def page_fields(fetches: DataFrame) -> DataFrame:
    """Parse the rating, counts and photo of each successful fetch. Missing numbers are 0; unparseable ones are null."""
    pages = _filter_successful_fetches(fetches).withColumn(
        "texts", extract_page_fields("html")
    )
    return pages.select(
        "fetch_id",
        "id",
        *(value.alias(name) for name, value in _parse_fields(col("texts")).items())
    )


def extract_chart_bars(fetches: DataFrame) -> DataFrame:
    """Explode each readable chart into 24 rows, one per bar."""
    return _parse_charts(fetches).select(
        "fetch_id", "id", posexplode("bars").alias("slot", "bar")
    )


def build_visit_profiles(fetches: DataFrame) -> DataFrame:
    """Build a 24-hour visit profile from each readable chart, interpolating missing values."""
    bars = col("bars")
    return _parse_charts(fetches).select(
        "fetch_id",
        "id",
        interpolate_gaps(bars).alias("hourly_visit"),
        size(known_slots(bars)).alias("known_slots"),
    )


def select_fetch_per_place_day(fetches: DataFrame) -> DataFrame:
    """Select the first fetch per place and crawl date that `failed` or has readable `bars`, leaving `html` unparsed."""
    is_failed = col("failed")
    flagged = fetches.withColumn("failed", col("fetch_error").isNotNull())
    parsed = ensure_parallelism(
        flagged.filter("failed or chart_png is not null"), "fetch_id"
    ).withColumns(
        {
            "html": when(~is_failed, col("html")),
            "bars": extract_bar_heights(when(~is_failed, col("chart_png"))),
        }
    )
    candidates = parsed.filter(is_failed | col("bars").isNotNull())
    return first_per_key(
        candidates.select(*_FETCH_COLUMNS, "bars", "html"),
        ["crawl_date", "id"],
        ["fetch_id"],
    )


def with_page_details(chosen: DataFrame) -> DataFrame:
    """Parse the HTML of the selected fetches (the most expensive step). Failed fetches get placeholder values."""
    is_failed = col("failed")
    fields = _parse_fields(col("texts"))
    details = {
        **{name: fields[name] for name in ("rating", "review_count", "blog_count")},
        "hourly_visit": when(is_failed, zero_profile()).otherwise(
            interpolate_gaps(col("bars"))
        ),
        "img_url": when(is_failed, FAILED_PHOTO_PLACEHOLDER).otherwise(
            fields["img_url"]
        ),
    }
    return (
        chosen.withColumn("texts", extract_page_fields("html"))
        .withColumns(details)
        .drop("texts", "bars", "html")
    )


def place_details(fetches: DataFrame) -> DataFrame:
    """Return one row of page details per place and crawl date."""
    return with_page_details(select_fetch_per_place_day(fetches))


def count_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Count fetches by crawl date and outcome, with failures broken down by error.

    Collection silently drops places without a readable chart, so page layout changes show up here first.
    """
    outcome = (
        when(col("fetch_error").isNotNull(), "failed")
        .when(isnull("chart_png"), "no_chart")
        .when(isnull("bars"), "unreadable_chart")
        .when(array_max("bars").isNull(), "no_bars")
        .otherwise("read")
    )
    parsed = ensure_parallelism(fetches, "fetch_id").withColumn(
        "bars", extract_bar_heights("chart_png")
    )
    return parsed.groupBy("crawl_date", outcome.alias("outcome"), "fetch_error").agg(
        count("*").alias("fetches")
    )


def _filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    return ensure_parallelism(fetches.filter("fetch_error is null"), "fetch_id")


def _parse_charts(fetches: DataFrame) -> DataFrame:
    return (
        _filter_successful_fetches(fetches)
        .withColumn("bars", extract_bar_heights("chart_png"))
        .filter("bars is not null")
    )


def _parse_fields(raw_fields: Column) -> dict[str, Column]:
    def trim_or_zero(text: Column) -> Column:
        return coalesce(trim_whitespace(text), lit("0"))

    def parse_count(title: str) -> Column:
        position = array_position(
            transform(raw_fields["titles"], lambda text: trim_whitespace(text)), title
        )
        text = trim_or_zero(get(raw_fields["counts"], position.cast("int") - 1))
        return number(replace(text, lit(",")), "[0-9]+", "bigint")

    return {
        "rating": number(
            trim_or_zero(get(raw_fields["ratings"], 0)),
            r"[0-9]+(\.[0-9]+)?",
            RATING_TYPE,
        ),
        "review_count": parse_count(REVIEW_TITLE),
        "blog_count": parse_count(BLOG_TITLE),
        "img_url": raw_fields["photo"],
    }
