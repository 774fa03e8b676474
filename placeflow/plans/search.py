"""Plan searches and extract restaurants from the search service's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    json_array_length,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from placeflow.functions.text import number
from placeflow.functions.values import typed_lit
from placeflow.operators.reuse import collect_distinct_days
from placeflow.operators.sequence import Sequence, descending

# The search service's group code for restaurants, and the number of places requested per page.
RESTAURANT_CODE = "FD6"
PAGE_SIZE = 6

MAX_BROADCAST_WORDS = 100_000
DOCUMENT_TEXT_FIELDS = [
    "place_name",
    "category_name",
    "category_group_code",
    "address_name",
    "phone",
    "x",
    "y",
]
DOCUMENT_SCHEMA = ", ".join(f"{name} string" for name in ["id", *DOCUMENT_TEXT_FIELDS])
# Documents and `meta` are parsed in a second step, so a malformed one does not invalidate the whole page.
ENVELOPE_SCHEMA = "response struct<documents: array<string>, meta: string>, whole boolean, corrupt string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def plan_searches(districts: DataFrame, words: DataFrame) -> DataFrame:
    """Pair each district row with every search word, adding `query`, `word_rank` and the total `word_count`."""
    word_count = words.count()
    ranked_words = _with_global_rank(words, "word_no", "word_rank")
    expanded = districts.withColumn("word_count", lit(word_count).cast("bigint"))
    expanded = expanded.withColumn(
        "word_rank", explode(F.sequence(lit(1), "word_count"))
    )
    searches = expanded.join(
        broadcast(ranked_words) if word_count <= MAX_BROADCAST_WORDS else ranked_words,
        "word_rank",
    )
    return searches.withColumn("query", concat_ws(" ", "district", "word"))


def search_seeds(districts: DataFrame, words: DataFrame, pages: int = 1) -> DataFrame:
    """Build a crawl's API calls, numbered by district, word and page. Only the two inputs are sorted, not the calls."""
    searches = plan_searches(
        _with_global_rank(districts, "district_id", "district_rank"), words
    )
    calls = searches.withColumn(
        "page", explode(typed_lit(list(range(1, pages + 1)), "array<int>"))
    )
    search_index = expr("(district_rank - 1) * word_count + word_rank - 1")
    call_no = (search_index * pages + col("page")).alias("call_no")
    return calls.select(
        call_no,
        "district_id",
        "word_no",
        "query",
        "page",
        lit(PAGE_SIZE).alias("page_size"),
    )


def _with_global_rank(df: DataFrame, order_by: str, rank_column: str) -> DataFrame:
    return Sequence.of(df, [], [col(order_by)]).rank(rank_column, salt_by=order_by).rows


def parse_responses(pages: DataFrame) -> DataFrame:
    """Replace `body` with `documents` (null unless the body is valid JSON containing that array) and `is_end`."""
    # Spark ignores text after the first JSON value. Wrap the body twice: no trailing text is valid in both an array and an object.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    envelope = when(
        is_single_value, concat(lit('{"response":'), "body", lit(',"whole":true}'))
    )
    parsed = pages.withColumn(
        "body", from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
    )
    response = when(
        col("body.whole") & col("body.corrupt").isNull(), col("body.response")
    )
    is_end = from_json(response["meta"], "is_end boolean")["is_end"].eqNullSafe(True)
    return parsed.withColumns(
        {"documents": response["documents"], "is_end": is_end}
    ).drop("body")


def explode_documents(responses: DataFrame, keep: list[str]) -> DataFrame:
    """Return one row per document, with its position on the page (`hit_no`) and the columns in `keep`."""
    # Parse inside the generator so that downstream filters on the fields do not parse the JSON again.
    documents = transform(
        "documents", lambda document: from_json(document, DOCUMENT_SCHEMA)
    )
    return responses.select(
        *keep, posexplode(documents).alias("position", "document")
    ).select(
        *keep,
        (col("position") + 1).alias("hit_no"),
        number(col("document.id"), "[0-9]{1,18}", "bigint").alias("id"),
        *(f"document.{name}" for name in DOCUMENT_TEXT_FIELDS),
    )


def is_restaurant() -> Column:
    return col("category_group_code") == RESTAURANT_CODE


def resolve_pagination(pages: DataFrame) -> DataFrame:
    """Parse the responses and add their document count (`listed`) and a `reached` flag.

    A response is `reached` if it is its page's last attempt and no earlier page ended the search.
    """
    responses = parse_responses(pages).withColumn("listed", array_size("documents"))
    order_by = [col("page"), descending("request_id")]
    sequence = Sequence.of(
        responses, ["crawl_date", "query"], order_by, like=pages, chained=True
    )
    is_last_attempt = ~col("page").eqNullSafe(col("previous_page"))
    end_flag = (is_last_attempt & (col("is_end") | (_hit_count() == 0))).cast("int")
    sequence = sequence.previous(previous_page=col("page")).running_sum(
        endings=end_flag
    )
    return sequence.rows.withColumn(
        "reached", is_last_attempt & (col("endings") == end_flag)
    )


def search_hits(pages: DataFrame) -> DataFrame:
    """Return every hit of each search, up to and including its final page."""
    hits = explode_documents(
        resolve_pagination(pages).filter("reached"),
        ["request_id", "crawl_date", "query", "page"],
    )
    return hits.select(
        "request_id",
        "hit_no",
        "crawl_date",
        "query",
        "page",
        "id",
        *DOCUMENT_TEXT_FIELDS,
    )


def aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate by day and id: total `hits`, restaurant hits (`hit_count`) and the first restaurant hit's fields."""
    first_hit = min_by(
        struct("query", *DOCUMENT_TEXT_FIELDS),
        when(is_restaurant(), struct("request_id", "hit_no")),
    )
    aggregated = hits.groupBy("crawl_date", "id").agg(
        first_hit.alias("first"),
        count_if(is_restaurant()).alias("hit_count"),
        count("*").alias("hits"),
    )
    return aggregated.select("crawl_date", "id", "first.*", "hit_count", "hits")


def restaurant_list(hits: DataFrame) -> DataFrame:
    """Return one row per day and restaurant. An earlier hit under another group code does not exclude a place."""
    return aggregate_hits(hits).filter("hit_count > 0 and id is not null").drop("hits")


def search_coverage(
    districts: DataFrame, words: DataFrame, pages: DataFrame
) -> DataFrame:
    """Classify each planned search as 'complete', 'broken' or 'missing' for each crawl day."""
    hit_count = when(col("reached"), _hit_count()).otherwise(0)
    is_complete = (col("is_end") & (hit_count > 0)) | (
        col("reached") & (col("listed") == 0)
    )
    executed = resolve_pagination(pages).groupBy("crawl_date", "query")
    executed = executed.agg(
        count("*").alias("requests"),
        count_if(hit_count > 0).alias("kept_pages"),
        F.sum(hit_count).alias("hits"),
        when(bool_or(is_complete), "complete").otherwise("broken").alias("status"),
    )
    crawl_date = explode(
        typed_lit(collect_distinct_days(pages, "crawl_date"), "array<date>")
    ).alias("crawl_date")
    planned = plan_searches(districts, words).select(crawl_date, "query").distinct()
    return (
        planned.join(executed, ["crawl_date", "query"], "left")
        .fillna(0)
        .fillna({"status": "missing"})
    )


def _hit_count() -> Column:
    return coalesce("listed", lit(0))
