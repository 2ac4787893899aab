"""Learning jobs: held-out evaluation runs and predictions cover every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from sql_checks import tables_dir
from trendmart.models import category_text
from trendmart.operators import cleanse
from trendmart.plans import learning
from trendmart.sources import tables


def test_category_model_predicts_every_unresolved_row(spark):
    root = tables_dir("odd")
    raw, docs = tables.raw_snapshots(spark, root), tables.category_documents(spark, root)
    labelled, unresolved = category_text.labelled_and_unresolved(raw, docs)
    out = learning.category_from_text_model(spark, root)
    assert out.count() == unresolved.count() > 0
    known = {r["category_title"] for r in labelled.select("category_title").distinct().collect()}
    assert {r["predicted_category_title"] for r in out.select("predicted_category_title").distinct().collect()} <= known
    row = out.first()
    assert 0.0 <= row["holdout_accuracy"] <= 1.0 and 0.0 < row["confidence"] <= 1.0


def test_category_model_learns_a_separable_signal(spark):
    # Made-up titles: each category has its own vocabulary.
    words = {"Music": "song beat album", "Sport": "goal match league", "Gaming": "level boss quest"}
    rows = [
        (f"v{i}", "US", f"{w.split()[i % 3]} {w.split()[(i + 1) % 3]} clip {i}", f"ch{i % 7}", None, cat)
        for cat, w in words.items()
        for i in range(60)
    ]
    df = spark.createDataFrame(rows, "video_id string, region string, title string, channel_title string, tags string, category_title string")
    model = category_text.train(category_text._text(df))
    assert model.holdout_accuracy > 0.9


def test_trend_length_model_covers_every_video_and_region(spark):
    root = tables_dir("odd")
    snaps = cleanse.cleanse(tables.raw_snapshots(spark, root), tables.category_documents(spark, root))
    out = learning.trend_length_model(spark, root)
    expected = snaps.select("video_id", "region").distinct().count()
    assert out.count() == expected
    assert out.where(F.col("predicted_days").isNull()).count() == 0
    assert out.first()["holdout_rmse"] > 0
