from random import Random

import numpy as np
import pytest

from ludolake.operators import ordering
from ludolake.operators.quantiles import Histogram

FRACTIONS = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_weighted_quantiles_match_quantiles_of_repeated_values(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    rng = Random(1)
    rows = [("single", 2.5, 1), ("pair", 1.0, 1), ("pair", 2.0, 1), ("pair", None, 9)]
    rows += [
        (rng.choice(["hot", "hot", None]), rng.randrange(400) / 7, rng.randint(1, 5))
        for _ in range(900)
    ]
    rows.append(("void", None, 3))
    df = spark.createDataFrame(rows, "key string, value double, weight int")

    quantiles_df = Histogram.of(df, ["key"]).quantiles(FRACTIONS)
    actual = {key: quantiles for key, *quantiles in quantiles_df.collect()}

    assert actual.pop("void") == [None] * len(FRACTIONS)
    assert actual.keys() == {"single", "pair", "hot", None}
    for key, quantiles in actual.items():
        values = [
            v
            for k, v, weight in rows
            if k == key and v is not None
            for _ in range(weight)
        ]
        assert quantiles == pytest.approx(np.quantile(values, list(FRACTIONS.values())))
