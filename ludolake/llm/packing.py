"""Bin packing of document pieces into training sequences, aiming for the fewest sequences."""

from collections import Counter
from collections.abc import Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ludolake.functions.binding import let
from ludolake.llm.bin_patterns import Pattern, plan_bins
from ludolake.llm.frames import (
    settle,
    unique_column_name,
    with_struct_fields,
    with_index_per_key,
)

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first", "each", *_PLACEMENT_COLUMNS)]
)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Sequence ids start at 0, and the pieces in a sequence are contiguous from offset 0. Packing is
    planned globally from the length histogram, which has at most ``capacity`` rows. The plan has at
    most four patterns per length and is broadcast. Pieces of the same length are indexed in
    parallel, and each piece's index determines its slot in the plan.

    Edge cases: both columns are null if the length is null or not between 1 and ``capacity``.
    Duplicate pieces and pieces with a null id each get their own placement. Empty input returns no
    rows. Existing columns with the output names are overwritten; all others are preserved.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    size_col, index_col, slots_col = (
        unique_column_name(pieces, name) for name in ("size", "serial", "slots")
    )
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    materialized = settle(pieces.withColumn(size_col, valid_length.cast("long")))
    histogram = dict(
        materialized.filter(col(size_col) > 0).groupBy(size_col).count().collect()
    )
    slot_table = _slots_by_length(plan_bins(histogram, capacity))
    plan = pieces.sparkSession.createDataFrame(slot_table).toDF(size_col, slots_col)

    def compute_placement(slot: Column) -> Column:
        index_in_slot = col(index_col) - slot.first
        sequence_id = slot.sequence_id + call_function("div", index_in_slot, slot.each)
        return struct(
            sequence_id, slot.offset + index_in_slot % slot.each * col(size_col)
        )

    indexed = with_index_per_key(materialized, size_col, ["doc_id", "piece"], index_col)
    joined = indexed.join(broadcast(plan), size_col, "left")
    slot = try_element_at(
        F.filter(slots_col, lambda slot: slot.first <= col(index_col)), lit(-1)
    )
    return with_struct_fields(
        joined, let(slot, compute_placement), _PLACEMENT_COLUMNS
    ).drop(size_col, index_col, slots_col)


def sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``doc_ids``, ``lengths`` and all ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def _slots_by_length(pattern_counts: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table from piece length to its slots in the packing plan.

    A slot assigns pieces from index ``first`` onwards to consecutive sequences beginning at
    ``sequence_id``, placing ``each`` pieces per sequence starting at ``offset``.
    """
    slots, next_index, sequence_id = {}, Counter(), 0
    for pattern, num_bins in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_bin = len(list(group))
            slots.setdefault(length, []).append(
                (next_index[length], per_bin, sequence_id, offset)
            )
            next_index[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    lengths = pa.array(list(slots), pa.int64())
    slot_lists = pa.array(slots.values(), pa.list_(_SLOT_TYPE))
    return pa.table({"length": lengths, "slots": slot_lists})
