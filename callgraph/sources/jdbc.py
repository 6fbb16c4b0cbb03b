"""Reading the source tables from a relational database over JDBC.

The read is split into ``partitions`` parallel range queries on a numeric
column, so no single task pulls a whole table, and the result is checked
against the same declared schema as the Parquet sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.sources.tables import ALL_SCHEMAS, SchemaMismatch


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str, column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read database ``table`` as source table ``name`` with ``partitions``
    range queries over ``column`` between ``lower`` and ``upper``; every
    declared column must exist and is cast to its declared type."""
    declared = ALL_SCHEMAS[name]
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
