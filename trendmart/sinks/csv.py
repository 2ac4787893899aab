"""Header CSV that round-trips exactly: staging folders and partitioned exports.

Writing keeps values as they are: no whitespace trimming, ``"`` quoting with
doubled-quote escapes, an empty string written as ``""`` and NULL as an empty
unquoted field, so NULL, empty text and texts such as ``NA`` or ``\\N`` all stay
distinct.
Reading uses the table's declared schema, multi-line records and the same
options, so a written folder reads back to the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmart.functions.fields import csv_fields
from trendmart.operators.joins import broadcast_if_small

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# On reading, a quoted empty field ("") arrives as this marker and is turned back
# into an empty string, while an unquoted empty field is NULL.
EMPTY_MARKER = "\u0000"

READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="false", emptyValue=EMPTY_MARKER)


# Records may hold line ends, so a file is read by one task: files stay this short.
ROWS_PER_FILE = 200_000


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as header CSV into ``path``, replacing the folder's content; files
    hold at most ``ROWS_PER_FILE`` rows each."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", str(ROWS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with its declared ``schema``."""
    return _restore_empty(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def read_staged_parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every ``.csv`` part under ``folder`` and its subfolders, nothing else.

    Markers, checksums and other objects are skipped, and sibling folders whose
    names merely start with the same text are never read. A folder without any
    part is an error, as is a part whose header differs from ``schema``.
    """
    df = (
        spark.read.options(**READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(schema)
        .csv(folder.rstrip("/") + "/")
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"no .csv parts under {folder}")
    return _restore_empty(df)


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned export; partition columns come from folder names and
    are cast to the types in ``schema``."""
    return _restore_empty(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def read_parts_by_header(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Bag union of every ``.csv`` part under ``folder``, each bound to the
    column names of its own header: parts may order, add or omit columns
    differently; absent columns are NULL and values are cast to ``schema``.

    The first line of every part gives its names; the widest header decides how
    many positional text fields the records are read with.
    """
    path = folder.rstrip("/") + "/"

    def parts(reader):
        return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")

    part = F.col("_metadata.file_path").alias("_file")
    lines = parts(spark.read).text(path).where("_metadata.file_block_start = 0")
    lines = lines.select(part, "value", F.monotonically_increasing_id().alias("_row"))
    headers = lines.groupBy("_file").agg(csv_fields(F.min_by("value", "_row")).alias("_names"))
    width = headers.agg(F.max(F.size("_names"))).first()[0] or 1
    # Where each wanted column stands is worked out once a part, not for every record.
    wanted = F.array(*[F.lit(f.name) for f in schema.fields])
    places = F.transform(wanted, lambda name: F.array_position("_names", name).cast("int") - 1)
    headers = headers.select("_file", places.alias("_places"))
    positional = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    options = dict(READ_OPTIONS, enforceSchema="true", mode="PERMISSIVE")
    records = parts(spark.read.options(**options)).schema(positional).csv(path)
    records = records.select(part, F.array(*positional.names).alias("_fields"))
    # One row per part file: a small side, broadcast after a size check.
    bound = records.join(broadcast_if_small(headers), "_file")

    def value(place: F.Column) -> F.Column:
        text = F.get("_fields", place)  # NULL for a column that the part lacks
        return F.when(text == EMPTY_MARKER, F.lit("")).otherwise(text)

    values = bound.select(F.transform("_places", value).alias("_values"))
    return values.select(*[F.get("_values", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
