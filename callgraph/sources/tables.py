"""Source and stored tables: declared schemas, validated reads.

Every table lives at ``<source_dir>/<name>.parquet``. A read checks that the
columns the jobs use exist with the declared types and then projects exactly
those columns, so Parquet column pruning applies from the first operator on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The nine relational source tables: the columns the jobs use, with their types.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "transcript_detail": _schema(
        ("transcriptid", L), ("keydevid", L), ("companyid", L), ("companyname", S),
        ("headline", S), ("mostimportantdateutc", D), ("mostimportanttimeutc", S)),
    "company_symbol": _schema(("relatedcompanyid", L), ("symbolvalue", S), ("activeflag", I)),
    "company_info": _schema(
        ("companyid", L), ("city", S), ("companystatustypeid", I), ("countryid", I)),
    "country_geo": _schema(("countryid", I), ("country", S)),
    "industry_tree": _schema(("companyid", L), ("subtypeid", L)),
    "industry_sic": _schema(("subtypeid", L), ("siccode", S), ("sicdescription", S)),
    "transcript": _schema(("transcriptid", L), ("keydevid", L), ("transcriptcreationdateutc", TS)),
    "transcript_component": _schema(
        ("transcriptcomponentid", L), ("transcriptid", L), ("componentorder", I),
        ("transcriptpersonid", L), ("componenttext", S)),
    "transcript_person": _schema(
        ("transcriptcomponentid", L), ("transcriptpersonid", L),
        ("transcriptpersonname", S), ("speakertypename", S)),
}

# Tables left behind by earlier loads, and the raw failed-company list.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "stored_company": _schema(
        ("id", L), ("companyid", L), ("companyname", S), ("symbol", S), ("country", S),
        ("industry", S)),
    "stored_participant": _schema(("c_transcriptpersonid", L), ("name", S), ("description", S)),
    "failed_company_log": _schema(("line", S)),
}

ALL_SCHEMAS = {**SOURCE_SCHEMAS, **STORED_SCHEMAS}


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All columns of a table, as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A validated table restricted to its declared columns."""
    declared = ALL_SCHEMAS[name]
    df = read_raw(spark, source_dir, name)
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass
class Sources:
    """Lazy, validated access to the tables of one source folder.

    Each table is read (and its schema checked) on first use and the same
    DataFrame is handed out afterwards, so a plan that touches a table twice
    scans one relation.
    """

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def lookup(self, name: str) -> DataFrame:
        """A small lookup table, marked for broadcast once a capped row count
        has shown it to be small (checked once per table)."""
        key = f"{name}#lookup"
        if key not in self._cache:
            from callgraph.operators.lookup import bounded_broadcast
            self._cache[key] = bounded_broadcast(self.table(name))
        return self._cache[key]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for table ``name`` (for example the rows a stream has
        delivered so far)."""
        self._cache[name] = df

    def validate_sources(self) -> None:
        """Check all nine source tables before any work starts."""
        for name in SOURCE_SCHEMAS:
            self.table(name)
