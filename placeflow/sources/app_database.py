"""JDBC sink for the app's PostgreSQL database. The PostgreSQL JDBC driver must be on Spark's classpath."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class AppDatabase:
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def upsert(self, df: DataFrame, table: str, key: str) -> None:
        """Atomically upsert `df` into `table`. The input must have one row per key.

        Tasks write to a staging table in parallel, then a single statement merges it into the target.
        """
        spark = df.sparkSession
        target_table = _quote_identifier(table)
        staging_table = f"placeflow_staging_{uuid.uuid4().hex}"
        columns = ", ".join(map(_quote_identifier, df.columns))
        updates = ", ".join(
            f"{_quote_identifier(name)} = EXCLUDED.{_quote_identifier(name)}"
            for name in df.columns
            if name != key
        )
        try:
            self._stage(df, staging_table)
            # Deduplicate with DISTINCT, because a task retried after committing stages its rows twice.
            self._execute(
                spark,
                f"INSERT INTO {target_table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table} "
                f"ON CONFLICT ({_quote_identifier(key)}) DO UPDATE SET {updates}",
            )
        finally:
            self._execute(spark, f"DROP TABLE IF EXISTS {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, staging_table, properties=self.properties)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()


def _quote_identifier(name: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))
