"""Publishing the star: catalog tables or a JDBC database.

Both targets follow the same protocol:

1. the star is checked against the declared rules first, and nothing is
   written when any rule is broken;
2. missing tables are created with their declared types (existing tables, and
   their rows, are left alone);
3. each table's rows are replaced while its definition is kept, the five
   dimensions first and the fact last, so a reader never sees fact keys
   without their members. The six replacements are separate writes; a rerun
   after a stop repairs a partial load.

Catalog tables are Parquet tables of the session catalog. That catalog keeps
neither NOT NULL nor primary keys for Parquet tables, so the declared rules are
recorded as table properties and enforced by the check before every load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.operators.constraints import require_valid
from trendmart.schemas import STAR_BY_NAME, STAR_TABLES, StarTable, ddl

LOAD_ORDER = tuple(t.name for t in STAR_TABLES)  # five dimensions, then the fact

TYPE_NAMES = {"bigint": "BIGINT", "int": "INT", "string": "STRING", "date": "DATE"}


def conform(df: DataFrame, table: StarTable) -> DataFrame:
    """Columns of ``df`` bound by name, in the table's order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its name and row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class CatalogWarehouse:
    """The six star tables as Parquet tables in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None, batch_size: int = 20_000):
        self.spark = spark
        self.database = database
        self.batch_size = batch_size
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_tables(self, tables=STAR_TABLES) -> list[str]:
        """Create the absent tables; return the names created."""
        created = []
        for t in tables:
            if self.exists(t.name):
                continue
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(t.name)} ({ddl(t.schema, not_null=True)}) USING parquet "
                f"TBLPROPERTIES ('primary_key' = '{','.join(t.primary_key)}', 'not_null' = 'all', "
                f"'max_string_length' = '{t.max_string_length}')"
            )
            created.append(t.name)
        return created

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the rows of an existing table, keeping its definition; files
        hold at most ``batch_size`` rows each."""
        (
            conform(rows, STAR_BY_NAME[table])
            .write.mode("overwrite")
            .option("maxRecordsPerFile", str(self.batch_size))
            .insertInto(self.name(table))
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.name(table))

    def publish(self, star: Mapping[str, DataFrame]) -> DataFrame:
        """Check, create if absent, then replace dimensions and the fact."""
        require_valid(dict(star))
        self.create_tables()
        for name in LOAD_ORDER:
            self.replace(name, star[name])
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        return row_counts({n: self.read(n) for n in LOAD_ORDER})

    def describe(self) -> DataFrame:
        """One row per column of the six tables as they exist: declared type,
        nullability and primary-key membership."""
        rows = []
        for t in STAR_TABLES:
            if not self.exists(t.name):
                continue
            props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(t.name)}").collect()}
            key = set(filter(None, props.get("primary_key", "").split(",")))
            not_null = props.get("not_null") == "all"
            for c in self.spark.catalog.listColumns(f"{self.database}.{t.name}"):
                rows.append(
                    (t.name, c.name, TYPE_NAMES.get(c.dataType, c.dataType.upper()), c.nullable and not not_null, c.name in key)
                )
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, nullable boolean, in_primary_key boolean"
        )


class JdbcWarehouse:
    """The six star tables in a database reached over JDBC.

    Tables are created with typed, NOT NULL columns and a primary key through
    one DDL statement each on the driver; loads truncate and insert in batches
    from every partition in parallel (one connection per partition), which
    keeps the table definition and its key.
    """

    SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR(255)", "date": "DATE"}

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str], batch_size: int = 20_000,
                 partitions: int | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batch_size = batch_size
        self.partitions = partitions

    def _execute(self, statement: str) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.execute(statement)
            stmt.close()
        finally:
            conn.close()

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe", properties=self.properties).schema
            return True
        except Exception:
            return False

    def create_tables(self, tables=STAR_TABLES) -> list[str]:
        created = []
        for t in tables:
            if self.exists(t.name):
                continue
            cols = ", ".join(f"{f.name} {self.SQL_TYPES[f.dataType.simpleString()]} NOT NULL" for f in t.schema.fields)
            self._execute(f"CREATE TABLE {t.name} ({cols}, PRIMARY KEY ({', '.join(t.primary_key)}))")
            created.append(t.name)
        return created

    def replace(self, table: str, rows: DataFrame) -> None:
        df = conform(rows, STAR_BY_NAME[table])
        if self.partitions:
            df = df.repartition(self.partitions)
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(self.batch_size))
            .jdbc(self.url, table, properties=self.properties)
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def publish(self, star: Mapping[str, DataFrame]) -> DataFrame:
        require_valid(dict(star))
        self.create_tables()
        for name in LOAD_ORDER:
            self.replace(name, star[name])
        return row_counts({n: self.read(n) for n in LOAD_ORDER})
