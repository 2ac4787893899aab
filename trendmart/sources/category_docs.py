"""Category documents as landed: one multi-line JSON document per region,
at ``{region}/{region}_category_id.json`` under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.schemas import CATEGORY_DOCUMENT

DOCUMENT_NAME = r"^(.+)_category_id\.json$"


def read_category_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per document; the region comes from the file name.

    The declared schema is applied, so no inference pass runs and item order,
    NULL items and NULL snippets are kept as written.
    """
    docs = (
        spark.read.schema(CATEGORY_DOCUMENT)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(f"{root.rstrip('/')}/*/*_category_id.json")
    )
    return docs.select(
        F.regexp_extract(F.col("_metadata.file_name"), DOCUMENT_NAME, 1).alias("region"),
        "kind",
        "etag",
        "items",
    )
