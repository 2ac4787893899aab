"""View factors against least squares with one column per region and category."""

from __future__ import annotations

import datetime as dt

import numpy as np
from sql_checks import tables_dir

from trendmart.models import view_factors
from trendmart.plans import learning, refresh

FACT = (
    "region string, category_title string, video_title string, publish_time date, "
    "start_trending_date date, views bigint"
)


def test_factors_equal_least_squares_with_dummies(spark):
    root = tables_dir("odd")
    rows = view_factors.observations(refresh.star_ops.natural_fact(refresh.snapshots_from_root(spark, root), True)).collect()
    groups = sorted({tuple(r)[:2] for r in rows})
    traits = np.array([tuple(r)[2:5] for r in rows])
    dummies = np.array([[tuple(r)[:2] == g for g in groups] for r in rows], dtype=float)
    x, y = np.hstack([traits, dummies]), np.array([r.log_views for r in rows])
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ weights
    errors = np.sqrt(left @ left / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))

    found = {r.factor: r for r in learning.view_factors(spark, root).collect()}
    assert list(found) == list(view_factors.FACTORS)
    for i, factor in enumerate(view_factors.FACTORS):
        assert np.allclose([found[factor].coefficient, found[factor].std_error], [weights[i], errors[i]], rtol=1e-6)
        assert found[factor].observations == len(rows)


def test_undetermined_factors_are_null(spark):
    day = dt.date(2018, 1, 1)
    # Every video trends as many days after its publishing as its title has letters.
    rows = [("US", "Film", "x" * n, day + dt.timedelta(n % 7), day + dt.timedelta(n % 7 + n), n * n) for n in range(1, 30)]
    for some in (rows, rows[:3], []):
        found = view_factors.view_factors(spark.createDataFrame(some, FACT)).collect()
        assert [(r.coefficient, r.std_error, r.observations) for r in found] == [(None, None, len(some))] * 3
