"""Category from text: learn category titles from titles and tags.

Rows whose category id resolves in their region give labelled text (title
plus tags, and the channel name as one more token); rows whose id does not resolve (unknown id, or none) get a
predicted category. The pipeline is Spark ML end to end — Unicode-aware
tokens, hashed term frequencies with IDF weights, multinomial naive Bayes —
so training is a couple of distributed passes and prediction is a map.
Evaluation holds out whole videos (by a hash of the id), so copies of one
video never sit on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.functions.fields import trim_spaces
from trendmart.operators.categories import resolvable_categories
from trendmart.operators.joins import broadcast_if_small

HOLDOUT_BUCKETS = 5  # one bucket of five held out


@dataclass
class CategoryModel:
    model: PipelineModel
    holdout_accuracy: float
    majority_accuracy: float


def _text(raw: DataFrame) -> DataFrame:
    title = F.coalesce(trim_spaces("title"), F.lit(""))
    tags = F.when(F.col("tags") == "[none]", F.lit("")).otherwise(F.coalesce(F.col("tags"), F.lit("")))
    return raw.withColumn("text", F.lower(F.concat_ws(" ", title, F.regexp_replace(tags, r'["|]', " "))))


def labelled_and_unresolved(raw: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows with a resolved category title, and rows without one."""
    known = broadcast_if_small(resolvable_categories(documents))
    rows = _text(raw.select("video_id", "region", "trending_date", "category_id", "title", "channel_title", "tags"))
    labelled = rows.join(known, ["region", "category_id"], "inner")
    unresolved = rows.join(known.select("region", "category_id").distinct(), ["region", "category_id"], "left_anti")
    return labelled, unresolved


def pipeline(num_features: int = 1 << 18, smoothing: float = 0.5) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            # The channel name, whole, is one more token: channels mostly stay
            # within a few categories.
            SQLTransformer(
                statement="SELECT *, concat(words, array(concat('channel=', coalesce(channel_title, '')))) AS tokens "
                "FROM __THIS__"
            ),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            StringIndexer(inputCol="category_title", outputCol="label", handleInvalid="keep"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def _is_holdout() -> F.Column:
    return F.pmod(F.xxhash64("video_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def train(labelled: DataFrame) -> CategoryModel:
    """Fit on four fifths of the videos and measure accuracy on the rest,
    then refit on every labelled row."""
    train_rows, test_rows = labelled.where(~_is_holdout()), labelled.where(_is_holdout())
    trial = pipeline().fit(train_rows)
    scored = trial.transform(test_rows)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    top = train_rows.groupBy("category_title").count().orderBy(F.desc("count"), "category_title").first()
    majority = test_rows.agg(F.avg((F.col("category_title") == F.lit(top["category_title"] if top else None)).cast("double"))).first()[0] or 0.0
    return CategoryModel(pipeline().fit(labelled), float(accuracy), float(majority))


def predict(model: CategoryModel, unresolved: DataFrame) -> DataFrame:
    """Predicted category title and its probability for every unresolved row."""
    indexer = [st for st in model.model.stages if hasattr(st, "labels")][0]
    to_title = IndexToString(inputCol="prediction", outputCol="predicted_category_title", labels=indexer.labels)
    scored = to_title.transform(model.model.transform(unresolved.withColumn("category_title", F.lit(None).cast("string"))))
    return scored.select(
        "video_id",
        "region",
        "trending_date",
        "category_id",
        "title",
        "predicted_category_title",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.lit(model.holdout_accuracy).alias("holdout_accuracy"),
    )
