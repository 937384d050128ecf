"""Synthetic controls: on communities made up for the test, and on the tables against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from impactlens.plans import inputs, study

ROLLUP = "source string, subreddit string, year int, month int, n_rows bigint"
CALENDAR = "subreddit string, year int, month int, day int"


def _months(name, rows):
    return [("comments", name, 2018 + i // 12, i % 12 + 1, int(n)) for i, n in enumerate(rows) if n]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_actual_rows_on_the_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = {(r.source, r.subreddit, r.year * 12 + r.month): r.n_rows for r in inputs.rollup(spark, root).collect() if r.year and r.month}
    rows = study.release_synthetic_control(spark, root).collect()
    assert len(rows) > 5
    for row in rows:
        at = row.year * 12 + row.month
        assert row.actual == sum(counts.get((row.source, row.subreddit, at + i), 0) for i in range(12))
        assert row.expected is None or row.effect is None or row.effect == pytest.approx(row.actual / row.expected)
