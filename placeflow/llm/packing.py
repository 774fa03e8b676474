"""Pack document pieces into training sequences to reduce padding.

Pieces are hash-partitioned into groups of bounded size, each with a representative length distribution. Each group is
packed in one task using bin completion. Rounding up to whole sequences wastes less than one sequence per group, out of
thousands.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from placeflow.llm.batches import (
    sizes_to_offsets,
    pickle_by_value,
    offsets_to_group_ids,
)
from placeflow.llm.bin_completion import complete_bins
from placeflow.llm.frames import task_count
from placeflow.operators.reuse import materialize

PIECES_PER_GROUP = 12_000
STEPS_PER_PIECE = 40
MIN_STEPS = 100_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of (`doc_id`, `piece`, `length`, ...), overwriting them if present.

    Every row is packed, including duplicates. Pieces within a sequence are contiguous from offset 0. Ties on length
    are broken by id, so the result is independent of input partitioning. `steps_per_piece` only limits the search for
    an improvement over best-fit packing. Other columns pass through unchanged, including nulls. Empty input returns
    no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, -(-pieces.count() // pieces_per_group))
    group_id = pmod(xxhash64("doc_id", "piece"), lit(num_groups)).cast("int")
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, max(MIN_STEPS, steps_per_piece * len(group))
        )

    # `sequence_id` temporarily holds the group id until the group is packed.
    partitioned = pieces.withColumn("sequence_id", group_id).repartitionById(
        task_count(pieces, num_groups), "sequence_id"
    )
    return partitioned.groupBy("sequence_id").applyInArrow(
        pickle_by_value(pack), schema
    )


def _pack_group(group: pa.Table, capacity: int, steps: int) -> pa.Table:
    lengths = group["length"].to_numpy()
    bins = complete_bins(lengths.tolist(), capacity, steps)
    bin_offsets = sizes_to_offsets([len(bin_items) for bin_items in bins])
    slot_lengths = np.concatenate(bins)
    bin_ids = offsets_to_group_ids(bin_offsets)
    global_offsets = sizes_to_offsets(slot_lengths)
    offsets = global_offsets[:-1] - global_offsets[bin_offsets[bin_ids]]
    row_to_slot = np.empty(len(group), np.int64)
    rows_by_length = np.lexsort(
        (group["piece"].to_numpy(), group["doc_id"].to_numpy(), lengths)
    )
    row_to_slot[rows_by_length] = np.argsort(slot_lengths, kind="stable")
    sequence_ids = (group["sequence_id"][0].as_py() << 32) + bin_ids[row_to_slot]
    packed = group.drop_columns("sequence_id").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets[row_to_slot]))
