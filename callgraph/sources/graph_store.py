"""A folder of graph node and edge sets that only grows.

A load adds its own rows to a set as a new version and rewrites nothing. A reader
takes, for each key, the row of the latest version that has the key, so later
loads win, and a version can also say that keys are gone. ``compact`` sums up what a
reader would see, which later reads start from; the versions before it stay.

Each version belongs to a named run. So the graph can also be read as certain
runs alone would have left it, for a report of what a run changed or to undo one.

Rows are written to a new attempt folder, and a finished attempt is published as
the next version (``v00001``, ...), a small file that names it. A write that
stopped half-way is never read, and its run can start again in the same store.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgraph.sources.workspace import child_names, publish, read_text

GONE, VERSION = "_gone", "_version"


class GraphStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, name: str) -> list[dict]:
        """What is known of each version of a set, oldest first."""
        numbers = sorted(int(child[1:]) for child in child_names(self.spark, f"{self.root}/{name}")
                         if child.startswith("v") and child[1:].isdigit())
        return [{"number": n} | json.loads(read_text(self.spark, f"{self.root}/{name}/v{n:05d}")) for n in numbers]

    def append(self, name: str, rows: DataFrame, keys: Sequence[str], run: str = "",
               gone: DataFrame | None = None, new_keys: bool = False) -> None:
        """Add ``rows`` (one for each key) to a set: they take the place of stored
        rows with the same ``keys``. Keys in ``gone`` leave the set. ``new_keys``
        states that no key is stored yet; readers then need not look for
        earlier rows. A run that was stopped may append its rows again."""
        version = rows.withColumn(GONE, F.lit(False))
        if gone is not None:
            version = version.unionByName(gone.select(*keys, F.lit(True).alias(GONE)), allowMissingColumns=True)
        kind = "new" if new_keys and gone is None else "change"
        written = self._written(name, version) | {"kind": kind, "keys": list(keys), "run": run}
        number = len(self.versions(name)) + 1
        while not publish(self.spark, f"{self.root}/{name}/v{number:05d}", json.dumps(written)):
            number += 1

    def _written(self, name: str, rows: DataFrame) -> dict:
        attempt = f"attempt-{uuid.uuid4().hex}"
        rows.write.mode("error").parquet(f"{self.root}/{name}/{attempt}")
        return {"attempt": attempt, "schema": rows.schema.json()}

    def read(self, name: str, runs: Collection[str] | None = None, digests: bool = False,
             only: DataFrame | None = None) -> DataFrame | None:
        """The set as it stands, or as ``runs`` alone would have left it; None if
        nothing was ever written. With ``digests``, a strong hash ``digest`` takes the
        place of the properties, so that comparing states moves no texts. ``only``
        names the keys to read."""
        versions = self.versions(name)
        if runs is None:
            sums = [v["number"] for v in versions if v["kind"] == "sum"]
            versions = [v for v in versions if v["number"] >= max(sums, default=0)]
        else:
            versions = [v for v in versions if v["kind"] != "sum" and v["run"] in runs]
        if not versions:
            return None
        rows = functools.reduce(DataFrame.unionByName, [self._rows(name, v, digests) for v in versions])
        if only is not None:
            rows = rows.join(only, versions[-1]["keys"], "left_semi")
        changes = [v for v in versions if v["kind"] == "change"]
        if changes and len(versions) > 1:
            keys = versions[-1]["keys"]
            latest = (functools.reduce(DataFrame.unionByName, [self._rows(name, v).select(*keys, VERSION) for v in changes])
                      .groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(VERSION).alias("_latest")))
            same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            rows = rows.join(latest, same & (F.col(VERSION) < F.col("_latest")), "left_anti")
        return rows.where(~F.col(GONE)).drop(GONE, VERSION)

    def _rows(self, name: str, version: dict, digests: bool = False) -> DataFrame:
        schema = StructType.fromJson(json.loads(version["schema"]))
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{version['attempt']}")
        if digests:
            properties = F.to_json(F.struct(F.lit(0).alias(VERSION), *sorted(set(rows.columns) - {GONE, *version["keys"]})))
            rows = rows.select(*version["keys"], F.unhex(F.sha2(properties, 256)).alias("digest"), GONE)
        return rows.withColumn(VERSION, F.lit(version["number"]))

    def compact(self, name: str) -> None:
        """Sum up the set in one version that reads start from."""
        versions = self.versions(name)
        written = self._written(name, self.read(name).withColumn(GONE, F.lit(False)))
        written |= {"kind": "sum", "keys": versions[-1]["keys"], "run": ""}
        if not publish(self.spark, f"{self.root}/{name}/v{versions[-1]['number'] + 1:05d}", json.dumps(written)):
            raise RuntimeError(f"another run has written {name} to {self.root} at the same time")

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()


def export_sets(sets: list[tuple[str, DataFrame]], sink_dir: str, batch_rows: int = 2000,
                send: Callable[[str, str, pa.RecordBatch], None] | None = None) -> DataFrame:
    """Export node and edge sets, in the order given, in batches of at most
    ``batch_rows`` rows, and report rows, batches and the largest batch per set.

    With ``send`` the rows go to ``send(set_name, attempt, batch)`` on the
    executors, one call per Arrow batch (for a live graph store). A task that Spark
    runs again sends its rows again under another attempt; the table
    ``sink_dir/<set>_batches`` names the attempts that count, so that the
    receiver can drop the others. Without ``send``, each batch becomes one file
    under ``sink_dir/<set>`` (a new folder).
    The report is computed from what was written, so a lost or repeated row
    shows.
    """
    spark = sets[0][1].sparkSession
    reports = []
    for name, df in sets:
        path = f"{sink_dir.rstrip('/')}/{name}"
        if send is None:
            df.write.mode("error").option("maxRecordsPerFile", batch_rows).parquet(path)
            per_file = spark.read.parquet(path).groupBy(F.input_file_name().alias("f")).count()
        else:
            per_file = _send_batches(df, name, batch_rows, send, path)
        reports.append(per_file.agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("batches"),
            F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("max_rows"),
        ).select(F.lit(name).alias("set"), "rows", "batches", "max_rows").collect()[0])
    return spark.createDataFrame(reports, "set STRING, rows BIGINT, batches BIGINT, max_rows BIGINT")


def _send_batches(df: DataFrame, name: str, batch_rows: int, send, path: str) -> DataFrame:
    """Send each task's rows in Arrow batches and record the size of each batch.
    Spark keeps the records of one attempt for each task only."""
    def run(batches):
        attempt = uuid.uuid4().hex
        for rows in batches:
            for start in range(0, rows.num_rows, batch_rows):
                part = rows.slice(start, batch_rows)
                send(name, attempt, part)
                yield pa.RecordBatch.from_pydict({"attempt": [attempt], "count": [part.num_rows]})
    df.mapInArrow(run, "attempt STRING, count BIGINT").write.mode("error").parquet(path + "_batches")
    return df.sparkSession.read.parquet(path + "_batches")
