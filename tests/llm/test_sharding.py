import re
from collections import defaultdict
from itertools import accumulate

import pytest

from ludolake.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shards_are_contiguous_balanced_and_gapless(spark, shards):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(seed, seed) for seed in range(200)]]
    rows = [*enumerate(texts), (None, "no id"), *[(50, "one id in many rows")] * 100]
    result = assign_shards(documents(spark, rows), shards)
    sharded_rows = result.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in sharded_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)

    sizes = [row.size for row in sharded_rows]
    sizes_by_shard = defaultdict(list)
    for row, end_offset in zip(sharded_rows, accumulate(sizes), strict=True):
        assert row.shard == (2 * end_offset - row.size) * shards // (2 * sum(sizes))
        assert (row.slot, row.byte_offset) == (
            len(sizes_by_shard[row.shard]),
            sum(sizes_by_shard[row.shard]),
        )
        sizes_by_shard[row.shard].append(row.size)
    assert all(
        abs(sum(row_sizes) - sum(sizes) / shards) < max(sizes)
        for row_sizes in sizes_by_shard.values()
    )
    assert_extra_columns_preserved(result, SHARD_COLUMNS)
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(6)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_sorted_rows(second_shard_df, "doc_id", "slot") == [(2, 0), (3, 1)]


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
