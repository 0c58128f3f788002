"""Test connected components and similarity search against brute-force results."""

from fractions import Fraction
from pathlib import Path
from random import Random

import pytest

from ludolake.operators import similarity
from ludolake.operators.components import components, build_star_edges
from ludolake.operators.similarity import find_similar_sets
from tests.compare import collect_sorted_rows

THRESHOLD = Fraction(7, 10)


def test_components_handle_long_chains_and_large_stars(spark):
    rng = Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, 299) for node in range(100, 299)),
    ]
    edges += [(400, 401), (401, 400), (401, 402), (402, 400), (500, 500)]

    result_df = components(spark.createDataFrame(edges, "node long, hub long"))

    groups = [range(-20, 20), range(100, 300), range(400, 403)]
    assert collect_sorted_rows(result_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_shared_key_produces_one_edge_per_node(spark):
    nodes_df = spark.range(1, 1001).selectExpr("id AS node", "'same' AS key")
    edges_df = build_star_edges(nodes_df).filter("node <> hub")
    assert collect_sorted_rows(edges_df) == [(node, 1) for node in range(2, 1001)]


@pytest.mark.parametrize(("wanted", "cell_size"), [(1000, 16), (3, 2)])
def test_similar_sets_returns_true_matches_up_to_limit(spark, wanted, cell_size):
    rng = Random(1)
    base_sets = [
        rng.sample(range(2 * size + 4), size) for size in (2, 5, 6, 10, 17, 33, 66, 120)
    ]
    variants = {
        frozenset(
            rng.sample(base_set, len(base_set) - rng.randint(0, len(base_set) // 3))
        )
        | frozenset(rng.sample(range(30), rng.randint(0, 2)))
        for base_set in base_sets
        for _ in range(25)
    }
    sets_by_id = dict(enumerate(variants))
    rows = [
        (set_id, sorted(map(str, tokens)), 1) for set_id, tokens in sets_by_id.items()
    ]
    df = spark.createDataFrame(rows, "set_id long, tokens array<string>, copies long")

    actual = collect_sorted_rows(find_similar_sets(df, THRESHOLD, wanted, cell_size))

    for left_id, left in sets_by_id.items():
        true_matches = {
            (
                left_id,
                right_id,
                len(left & right),
                len(left & right) / len(left | right),
            )
            for right_id, right in sets_by_id.items()
            if right_id != left_id
            and len(left & right) >= THRESHOLD * len(left | right)
        }
        matches = [row for row in actual if row[0] == left_id]
        assert (
            len(true_matches.intersection(matches))
            == len(matches)
            == min(wanted, len(true_matches))
        )


@pytest.mark.parametrize(("common", "alike"), [(4, False), (5, True)])
def test_candidate_count_scales_linearly_when_sets_share_tokens(
    spark, monkeypatch, common, alike
):
    candidate_counts = []
    original_verify = similarity._confirmed

    def count_and_verify(candidates_df, *args):
        candidate_counts[-1] += candidates_df.count()
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_confirmed", count_and_verify)
    for num_sets in (500, 2_000):
        candidate_counts.append(0)
        tokens_expr = f"concat(array(id), sequence(-1L, -{common}L)) AS tokens"
        sets_df = spark.range(num_sets).selectExpr(
            "id AS set_id", tokens_expr, "1L AS copies"
        )
        assert find_similar_sets(sets_df, THRESHOLD, 5).count() == 5 * num_sets * alike
    assert (
        candidate_counts[1]
        <= 5 * candidate_counts[0]
        <= 5 * 500 * 2 * similarity.CELL_SIZE * alike
    )


def test_components_retain_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    components(spark.range(20).selectExpr("id AS node", "id + 1 AS hub"))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
