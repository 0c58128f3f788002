"""An exact Jaccard similarity search that finds a limited number of matches for each set.

Each set lists its tokens rarest first. If two sets meet the threshold, their first k shared tokens
lie within a short prefix of each (prefix filtering). Every combination of k prefix tokens is a
signature. The tokens it skips count as unshared, which bounds the size of a match (``reach``).
Sets are bucketed by signature, size and that bound. A set probes a bucket of one of its signatures
only if each side's size is within the other's bound, pruning pairs with too many unshared tokens.

Each bucket is hash-partitioned into small cells. A set probes one cell first, then progressively
more, but only while it needs more matches. A large bucket is therefore cheap when its sets are
similar, and no match is missed when they are not.
"""

import math
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from ludolake.operators.frames import union_all
from ludolake.operators.joins import join_lookup
from ludolake.operators.picks import top_n_per_group
from ludolake.sources.scratch import materialize, materialize_and_measure, release

# Tokens per signature, keyed by the minimum size of the smaller set in a pair. Long signatures are
# more selective, but a large set would have too many of them.
SIGNATURE_LENGTHS = {1: 1, 4: 4, 17: 3, 33: 2, 65: 1}
CELL_SIZE = 16
CELL_GROWTH = 8


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, max_matches: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return up to ``max_matches`` per set as ``set_id``, ``other_id``, ``shared``, ``jaccard``.

    Each row of ``sets`` has distinct ``tokens`` in a common global order, a ``set_id`` and the
    number of ``copies`` it represents. The search for a set stops when its own duplicates plus the
    copies of its matches reach ``max_matches``, or when no matches remain.
    """
    signatures = materialize(_generate_signatures(sets, threshold))
    shared_counts = signatures.groupBy("signature").count().filter(col("count") > 1)
    shared_signatures = materialize(
        join_lookup(signatures, shared_counts, "signature", "semi")
    )
    buckets = materialize(_compute_bucket_sizes(shared_signatures, cell_size))
    cells = materialize(_assign_cells(shared_signatures, buckets, _is_own_bucket()))
    sizes_compatible = (col("size") <= col("their_reach")) & (
        col("their_size") <= col("reach")
    )
    should_probe = sizes_compatible & (~_is_own_bucket() | (col("sets") > 1))
    probes = materialize(
        _assign_cells(
            shared_signatures.filter(col("copies") <= max_matches),
            buckets,
            should_probe,
        )
    )
    release(signatures, shared_signatures, buckets)

    previous_matches, offsets = [], range(1)
    while True:
        candidates = _generate_candidates(probes, cells, offsets)
        all_matches = union_all(
            [*previous_matches, _confirmed(candidates, sets, threshold)]
        ).distinct()
        top_matches = top_n_per_group(
            all_matches, ["set_id"], [desc("jaccard"), asc("other_id")], max_matches
        )
        matches = materialize(top_matches.drop("place"))

        match_counts = matches.groupBy("set_id").agg(
            F.sum("other_copies").alias("found")
        )
        unfinished = probes.filter(col("cells") > offsets.stop).join(
            match_counts, "set_id", "left"
        )
        next_probes = unfinished.filter(
            col("copies") + coalesce("found", lit(0)) <= max_matches
        )
        next_probes, num_remaining = materialize_and_measure(
            next_probes.drop("found"), count("*")
        )
        release(probes, *previous_matches)
        if not num_remaining:
            release(cells, next_probes)
            return matches.drop("other_copies")
        previous_matches, probes = [matches], next_probes
        offsets = range(offsets.stop, offsets.stop * CELL_GROWTH)


def _generate_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures at every length that a potential match could require."""
    size = col("size")
    max_unshared = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    sized_sets = sets.withColumn("size", F.size("tokens"))
    signature_dfs = []
    for start, end in pairwise([*SIGNATURE_LENGTHS, math.inf]):
        expanded = sized_sets.filter((size >= start) & (size - max_unshared < end))
        index = lit(-1)
        tokens = []
        for position in range(SIGNATURE_LENGTHS[start]):
            next_indices = sequence(index + 1, max_unshared.cast("int") + position)
            expanded = expanded.withColumn(f"at_{position}", explode(next_indices))
            index = col(f"at_{position}")
            tokens.append(get("tokens", index))
        signature = xxhash64(*tokens).alias("signature")
        max_overlap = (size - index + len(tokens) - 1).cast("long")
        max_combined_size = (
            max_overlap
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        max_match_size = (floor(max_combined_size) - size).alias("reach")
        signature_dfs.append(
            expanded.select("set_id", "size", "copies", signature, max_match_size)
        )
    return union_all(signature_dfs)


def _compute_bucket_sizes(signatures: DataFrame, cell_size: int) -> DataFrame:
    """Count each bucket's ``sets`` and the ``cells`` they need, rounded up to a power of two."""
    num_sets = count("*")
    num_cells = F.pow(2, greatest(ceil(log2(num_sets / cell_size)), lit(0))).cast(
        "long"
    )
    bucket_sizes = signatures.groupBy("signature", "size", "reach").agg(
        num_sets, num_cells
    )
    return bucket_sizes.toDF("signature", "their_size", "their_reach", "sets", "cells")


def _is_own_bucket() -> Column:
    return (col("size") == col("their_size")) & (col("reach") == col("their_reach"))


def _assign_cells(
    signatures: DataFrame, buckets: DataFrame, condition: Column
) -> DataFrame:
    """Assign each set a ``cell`` in every ``bucket`` of its signatures that meets ``condition``."""
    eligible = join_lookup(signatures, buckets, "signature").filter(condition)
    bucket = xxhash64("signature", "their_size", "their_reach").alias("bucket")
    cell = pmod(xxhash64("set_id"), col("cells")).alias("cell")
    return eligible.select("set_id", "copies", bucket, "cells", cell)


def _generate_candidates(
    probes: DataFrame, cells: DataFrame, offsets: range
) -> DataFrame:
    """Pair each probing set with the sets in the cells at the given XOR offsets from its own."""
    offset = explode(
        sequence(lit(offsets.start), least(lit(offsets.stop), "cells") - 1)
    )
    probed_cells = probes.withColumn("offset", offset).withColumn(
        "cell", col("cell").bitwiseXOR(col("offset"))
    )
    return (
        probed_cells.join(
            cells.withColumnRenamed("set_id", "other_id"), ["bucket", "cell"]
        )
        .filter(col("set_id") != col("other_id"))
        .select("set_id", "other_id")
        .distinct()
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    renames = {"set_id": "other_id", "tokens": "other_tokens", "copies": "other_copies"}
    with_tokens = join_lookup(candidates, sets, "set_id")
    union_size = F.size("tokens") + F.size("other_tokens") - col("shared")
    return (
        join_lookup(with_tokens, sets.withColumnsRenamed(renames), "other_id")
        .withColumn("shared", F.size(array_intersect("tokens", "other_tokens")))
        .filter(_meets_threshold(col("shared"), union_size, threshold))
        .withColumn("jaccard", col("shared") / union_size)
        .select("set_id", "other_id", "other_copies", "shared", "jaccard")
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )
