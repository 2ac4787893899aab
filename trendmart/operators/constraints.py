"""Declared rules of the warehouse, checked as distributed counts.

Rules per star table: ``not_null`` (rows with a NULL in any column),
``primary_key`` (rows whose key value occurs more than once), and either
``max_length_255`` (rows with a string longer than 255 characters) for the
string-keyed dimensions or ``int_range`` (rows with an INT column outside the
32-bit range) for the date dimension and the fact. Every rule is one aggregate
pass; the key check is a group-by on the key with partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmart.schemas import DATE_DIM, STAR_BY_NAME, VIDEO_FACT, StarTable

INT_MIN, INT_MAX = -2147483648, 2147483647
RANGE_CHECKED = {DATE_DIM.name, VIDEO_FACT.name}


def _any(conds) -> F.Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def table_violations(df: DataFrame, table: StarTable) -> DataFrame:
    """Violation counts of one table: one row per rule."""
    cols = table.columns
    null_rows = F.count_if(_any(F.col(c).isNull() for c in cols))
    if table.name in RANGE_CHECKED:
        ints = [f.name for f in table.schema.fields if isinstance(f.dataType, T.IntegerType)]
        # Values are read as BIGINT so that out-of-range numbers are visible.
        extra_rule = "int_range"
        extra = F.count_if(
            _any((F.col(c).cast("bigint") < INT_MIN) | (F.col(c).cast("bigint") > INT_MAX) for c in ints)
        )
    else:
        strings = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
        extra_rule = f"max_length_{table.max_string_length}"
        extra = F.count_if(_any(F.char_length(F.col(c)) > table.max_string_length for c in strings))
    per_row = df.agg(null_rows.alias("not_null"), extra.alias(extra_rule)).select(
        F.explode(
            F.array(
                F.struct(F.lit("not_null").alias("rule"), F.col("not_null").cast("bigint").alias("violations")),
                F.struct(F.lit(extra_rule).alias("rule"), F.col(extra_rule).cast("bigint").alias("violations")),
            )
        ).alias("v")
    ).select("v.rule", "v.violations")
    dup = (
        df.groupBy(*table.primary_key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("primary_key").alias("rule"), "violations")
    )
    return per_row.unionByName(dup).select(F.lit(table.name).alias("table_name"), "rule", "violations")


def check_constraints(star: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every table in ``star`` (zero counts included)."""
    parts = [table_violations(df, STAR_BY_NAME[name]) for name, df in star.items()]
    return reduce(DataFrame.unionByName, parts)


def violations_total(report: DataFrame) -> int:
    """Sum of all violation counts of a constraint report (one small row per rule)."""
    return int(report.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0])


class ConstraintViolation(RuntimeError):
    """Raised when a load is refused because the star breaks a declared rule."""


def require_valid(star: dict[str, DataFrame]) -> DataFrame:
    """Run the check; raise before anything is written if any rule is broken."""
    report = check_constraints(star)
    rows = report.collect()
    bad = [r for r in rows if r["violations"]]
    if bad:
        raise ConstraintViolation(
            "star breaks declared rules: " + ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        )
    return report


DIMENSION_KEYS = (
    ("video_dim", "video_key"),
    ("category_dim", "category_key"),
    ("channel_dim", "channel_key"),
    ("region_dim", "region_key"),
    ("date_dim", "publish_time_key"),
)


def referential_integrity(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows whose key names no member, and unused members."""
    fact = star[VIDEO_FACT.name]
    parts = []
    for name, key in DIMENSION_KEYS:
        members = star[name].select(key).distinct()
        used = fact.select(key).distinct()
        orphans = fact.join(members, key, "left_anti").agg(F.count(F.lit(1)).alias("n"))
        unused = star[name].join(used, key, "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("orphan_fact_rows").alias("m"), "n"))
        parts.append(unused.select(F.lit(name).alias("table_name"), F.lit("unused_members").alias("m"), "n"))
    counts = reduce(DataFrame.unionByName, parts)
    return counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("m") == m, F.col("n"))).cast("bigint").alias(m) for m in ("orphan_fact_rows", "unused_members")]
    )
