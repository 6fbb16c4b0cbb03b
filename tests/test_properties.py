"""Results do not depend on input order or partitioning: every winner is
fixed by a total order, never by which row a task happens to see first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callgraph.plans import graph as G
from callgraph.plans.build import Build
from callgraph.sources.tables import SOURCE_SCHEMAS, Sources
from conftest import source_dir, spark_rows


def shuffled_sources(spark, folder, seed):
    src = Sources(spark, folder)
    for name in list(SOURCE_SCHEMAS) + ["stored_company", "stored_participant"]:
        src.replace(name, src.table(name).orderBy(F.rand(seed)).repartition(7 + seed))
    return src


@pytest.mark.parametrize("seed", [1, 2])
def test_outputs_ignore_input_order(spark, seed):
    folder = source_dir("odd")
    plain = Build(Sources(spark, folder))
    mixed = Build(shuffled_sources(spark, folder, seed))
    for name in ["company", "ecc", "statements", "participation", "unique_participants"]:
        assert spark_rows(getattr(mixed, name)) == spark_rows(getattr(plain, name)), name
    for name in G.NODE_SETS:
        assert spark_rows(mixed.graph_set(name)) == spark_rows(plain.graph_set(name)), name
