"""Archive the raw and score tables for the history jobs. Each refresh overwrites them with one crawl and one hour."""

import logging
from datetime import datetime

from pyspark.sql.functions import col

from placeflow.functions.clock import timestamp_lit
from placeflow.operators.sequence import Sequence
from placeflow.plans.crawls import with_record_ids
from placeflow.sources import tables
from placeflow.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def archive_refresh(warehouse: Warehouse, now: datetime) -> None:
    """Append the current raw and score tables to their archives, once per table version.

    IDs increase across loads, so a reloaded crawl does not supersede the original, and readings for a rescored
    timestamp act as corrections to the earlier ones.
    """
    _append_to_archive(
        warehouse.table(tables.RAW_PLACES),
        warehouse.table(tables.CRAWL_ARCHIVE),
        "record_id",
        now,
    )
    _append_to_archive(
        warehouse.table(tables.SCORES),
        warehouse.table(tables.SCORE_ARCHIVE),
        "reading_id",
        now,
    )


def _append_to_archive(
    source: Table, archive: Table, id_column: str, now: datetime
) -> None:
    """Append a new source version with IDs in the refresh's deduplication order. Only exact duplicates share an ID."""
    name = source.spec.name
    version = source.snapshot().version
    if source.exists() and not archive.has_reached(name, version):
        source_df = source.read()
        last_id = archive.mark(id_column) or 0
        ordered = Sequence.of(
            with_record_ids(source_df), [], [col("id"), col("record_id")]
        )
        ranked_df = ordered.rank("rank", salt_by="id").rows
        archive_df = ranked_df.withColumns(
            {id_column: col("rank") + last_id, "loaded_at": timestamp_lit(now)}
        )
        rows_written = archive.append(
            archive_df, marks={name: version, id_column: last_id + source_df.count()}
        )
        log.info("archived %d rows of %s", rows_written, name)
