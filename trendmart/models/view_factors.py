"""Which traits of a video go with high views, region and category aside.

Least squares with one constant per region and category: both sides lose their mean
within the group, which leaves a regression on the traits alone. All it needs are the
sums of products around those means. Spark merges them from partial aggregates, so
that a group holding much of the data costs no more than the others, and four numbers
by four reach the driver, whatever the size of the data.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("title_length", "weekend", "days_to_trend")
GROUP = ("region", "category_title")
# Share of a trait's variation, the others accounted for, below which it counts as none.
NEGLIGIBLE = 1e-9


def observations(fact: DataFrame) -> DataFrame:
    """The traits and logarithm of views of fact rows that hold natural keys."""
    return fact.select(
        *GROUP,
        F.char_length("video_title").cast("double").alias("title_length"),
        F.dayofweek("publish_time").isin(1, 7).cast("double").alias("weekend"),
        F.date_diff("start_trending_date", "publish_time").cast("double").alias("days_to_trend"),
        F.log1p(F.greatest("views", F.lit(0)).cast("double")).alias("log_views"),
    )


def view_factors(fact: DataFrame) -> DataFrame:
    """One row per trait: its coefficient, standard error and the number of
    observations. Both figures are null where the rows don't determine all
    coefficients, as in an empty table."""
    columns = (*FACTORS, "log_views")
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    groups = observations(fact).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.covar_pop(columns[i], columns[j]).alias(f"p{i}{j}") for i, j in pairs],
    )
    n, n_groups, *sums = groups.agg(
        F.sum("n"), F.count(F.lit(1)), *[F.sum(F.col("n") * F.col(f"p{i}{j}")) for i, j in pairs]
    ).first()
    n = n or 0
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    fitted = least_squares(products, n - n_groups - len(FACTORS))
    rows = [(f, *(fitted[i] if fitted else (None, None)), n) for i, f in enumerate(FACTORS)]
    return fact.sparkSession.createDataFrame(
        rows, "factor string, coefficient double, std_error double, observations bigint"
    )


def least_squares(products: np.ndarray, freedom: int) -> list[tuple[float, float]] | None:
    """Coefficients of all columns but the last, which they explain, and their standard
    errors, from the sums of products; None if these don't determine them."""
    inner, outer = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.diag(inner))
    if freedom <= 0 or not (scale > 0).all():
        return None
    correlation = inner / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < NEGLIGIBLE:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    coefficients = inverse @ outer
    left = max(float(products[-1, -1] - coefficients @ outer), 0.0)
    errors = np.sqrt(left / freedom * np.diag(inverse))
    return [(float(c), float(e)) for c, e in zip(coefficients, errors)]
