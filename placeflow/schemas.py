"""Explicit schemas, as ordered mappings from column name to Spark type. The library never uses schema inference."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

# When a reading was scored.
TIMESTAMP_COLUMN = "calculation_timestamp"
HOURS = range(24)
HOUR_COLUMNS = [f"time{hour}" for hour in HOURS]
SCORE_COLUMNS = ["rec_quality", "rec_balanced", "rec_convenience"]

COORDINATE_TYPE = "decimal(15,12)"
RATING_TYPE = "decimal(3,1)"
APP_SCORE_TYPE = "decimal(15,14)"

# A crawled place record, in day file column order.
PLACE_SCHEMA: Schema = {
    "id": "bigint",
    "place_name": "string",
    "category_name": "string",
    "category_group_code": "string",
    "address_name": "string",
    "phone": "string",
    "x": COORDINATE_TYPE,
    "y": COORDINATE_TYPE,
    "rating": RATING_TYPE,
    "review_count": "bigint",
    "blog_count": "bigint",
    "hourly_visit": "string",
    "img_url": "string",
    "update_time": "date",
}

# Features derived from a crawled place.
PLACE_FEATURES_SCHEMA: Schema = {
    "category": "string",
    "base_population": "decimal(18,4)",
    "quality_score": "decimal(18,4)",
    "rating": "decimal(3,2)",
    **dict.fromkeys(HOUR_COLUMNS, "smallint"),
    "cluster": "int",
}

# Place attributes displayed on the map.
MAP_SCHEMA: Schema = {
    "name": "string",
    "region": "string",
    "city": "string",
    "category": "string",
    "x": COORDINATE_TYPE,
    "y": COORDINATE_TYPE,
    "waiting": "int",
    "rating": RATING_TYPE,
    "phone": "string",
    "image_url": "string",
    "address": "string",
    **dict.fromkeys(SCORE_COLUMNS, APP_SCORE_TYPE),
    "cluster": "int",
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "districts": {"district_id": "bigint", "district": "string"},
    "search_words": {"word_no": "bigint", "word": "string"},
    "search_pages": {
        "request_id": "bigint",
        "crawl_date": "date",
        "query": "string",
        "page": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "place_pages": {
        "fetch_id": "bigint",
        "id": "bigint",
        "crawl_date": "date",
        "fetched_at": "timestamp",
        "fetch_error": "string",
        "html": "string",
        "chart_png": "binary",
    },
    "day_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "file_date": "date",
        "line": "string",
    },
    "place_raw": {"record_id": "bigint", **PLACE_SCHEMA, "loaded_at": "timestamp"},
    "waiting_readings": {
        "reading_id": "bigint",
        "id": "bigint",
        "current_visitors": "decimal(18,4)",
        "waiting": "int",
        **dict.fromkeys(SCORE_COLUMNS, "decimal(18,6)"),
        "calculation_timestamp": "timestamp",
        "loaded_at": "timestamp",
    },
    "app_places": {"restaurant_id": "bigint", **MAP_SCHEMA},
    "map_searches": {
        "search_id": "bigint",
        "user_id": "bigint",
        "searched_at": "timestamp",
        "restaurant_id": "bigint",
    },
    "service_answers": {
        "answer_id": "bigint",
        "kind": "string",
        "request": "string",
        "page": "int",
        "attempt": "int",
        "delay_ms": "int",
        "error": "string",
        "body": "string",
        "chart_png": "binary",
    },
    "model_columns": {
        "column_name": "string",
        "column_no": "int",
        "center": "double",
        "spread": "double",
    },
    "model_centroids": {
        "cluster": "int",
        "column_name": "string",
        "coordinate": "double",
    },
    "job_runs": {
        "run_id": "bigint",
        "dag_id": "string",
        "state": "string",
        "logical_date": "timestamp",
        "start_date": "timestamp",
        "end_date": "timestamp",
    },
    "task_runs": {
        "task_run_id": "bigint",
        "run_id": "bigint",
        "dag_id": "string",
        "task_id": "string",
        "state": "string",
        "try_number": "int",
        "start_date": "timestamp",
        "end_date": "timestamp",
    },
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can prune joins and unions with it."""
    null_exprs = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).filter("false").selectExpr(*null_exprs)
