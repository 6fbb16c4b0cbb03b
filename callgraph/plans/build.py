"""One load over one source folder: every derived dataset, built lazily once.

Queries that need several datasets (the graph, the load status, the counts)
share the same plans through one ``Build``. The company master is persisted
because the surrogate-id step runs small actions over it; it holds one row
per company, so it stays small at any input size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.functions.scalars import code_points, strip_white_space, word_count
from callgraph.plans import graph as G
from callgraph.plans import masters as M
from callgraph.plans import transcripts as X
from callgraph.sources.tables import Sources


class Build:
    def __init__(self, src: Sources, company_ids: DataFrame | None = None,
                 company: DataFrame | None = None, ecc: DataFrame | None = None):
        """``company_ids`` (a ``companyid`` column) restricts the transcript
        load to those master companies; the masters stay whole. ``company``
        and ``ecc`` supply master tables that were already built (for example
        read back from storage) instead of deriving them again."""
        self.src = src
        self.company_ids = company_ids
        if company is not None:
            self.__dict__["company"] = company
        if ecc is not None:
            self.__dict__["ecc"] = ecc

    def _keep(self, df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
        """Persist a result several outputs read, on executor disk, so cached
        results never compete with execution memory (joins, sorts and
        aggregations keep all of it)."""
        df = df.persist(level)
        self.__dict__.setdefault("_kept", []).append(df)
        return df

    def release(self) -> None:
        """Drop the persisted intermediate results of this load."""
        for df in self.__dict__.pop("_kept", []):
            df.unpersist()

    @cached_property
    def company(self) -> DataFrame:
        return self._keep(M.company_master(self.src))

    @cached_property
    def calls(self) -> DataFrame:
        return M.distinct_calls(self.src)

    @cached_property
    def ecc(self) -> DataFrame:
        return self._keep(M.load_ecc_master(None, self.calls, self.company))

    @cached_property
    def masters(self) -> M.Masters:
        return M.Masters(company=self.company, ecc=self.ecc, calls=self.calls)

    @cached_property
    def load_companies(self) -> DataFrame:
        """Master companies whose transcripts this load processes."""
        if self.company_ids is None:
            return self.company
        return self.company.join(self.company_ids.select("companyid"), "companyid", "left_semi")

    @cached_property
    def latest_keys(self) -> DataFrame:
        # Persisted: statements, speakers, nodes, edges and reports all start here.
        return self._keep(X.latest_component_keys(self.src, self.load_companies))

    @cached_property
    def latest_components(self) -> DataFrame:
        return X.with_text(self.src, self.latest_keys)

    @cached_property
    def statement_keys(self) -> DataFrame:
        return self._keep(X.extract_statement_keys(self.latest_keys))

    @cached_property
    def statements(self) -> DataFrame:
        return X.with_text(self.src, self.statement_keys)

    @cached_property
    def statement_sizes(self) -> DataFrame:
        """Statement rows with the length and word count of their text in its place."""
        return X.with_values(self.src, self.statement_keys, chars=code_points("componenttext"),
                             words=word_count("componenttext"))

    @cached_property
    def statement_digests(self) -> DataFrame:
        """A strong hash of each statement's trimmed text; none for a blank one."""
        text = strip_white_space("componenttext")
        return X.component_values(self.src, self.statement_keys,
                                  digest=F.when(text != "", F.sha2(text, 256)))

    @cached_property
    def participation_rows(self) -> DataFrame:
        return X.participation_rows(self.statement_keys)

    @cached_property
    def participation(self) -> DataFrame:
        return self.participation_rows.select(*X.PARTICIPATION_COLUMNS)

    @cached_property
    def unique_participants(self) -> DataFrame:
        return X.unique_participant_rows(self.participation_rows).select(*X.PARTICIPATION_COLUMNS)

    # Graph sets.
    @cached_property
    def company_nodes(self) -> DataFrame:
        return G.company_nodes(self.company)

    @cached_property
    def country_nodes(self) -> DataFrame:
        return G.country_nodes(self.company)

    @cached_property
    def industry_nodes(self) -> DataFrame:
        return G.industry_nodes(self.company)

    @cached_property
    def ecc_nodes(self) -> DataFrame:
        return G.ecc_nodes(self.ecc, self.company)

    @cached_property
    def in_country_edges(self) -> DataFrame:
        return G.in_country_edges(self.company)

    @cached_property
    def in_industry_edges(self) -> DataFrame:
        return G.in_industry_edges(self.company)

    @cached_property
    def arranged_edges(self) -> DataFrame:
        return G.arranged_edges(self.ecc, self.company)

    @cached_property
    def participant_nodes(self) -> DataFrame:
        return G.participant_nodes(self.unique_participants)

    @cached_property
    def statement_places(self) -> DataFrame:
        """Statement nodes without their texts."""
        return G.statement_nodes(
            self.statement_keys.withColumn("componenttext", F.lit(None).cast("string"))).drop("text")

    @cached_property
    def statement_nodes(self) -> DataFrame:
        texts = X.component_texts(self.src, self.statement_keys)
        return self.statement_places.join(texts, "c_transcriptcomponentid", "left").select(
            "c_transcriptcomponentid", F.col("componenttext").alias("text"), "name", "order")

    @cached_property
    def participated_in_edges(self) -> DataFrame:
        return G.participated_in_edges(self.participation, self.ecc)

    @cached_property
    def was_given_at_edges(self) -> DataFrame:
        return G.was_given_at_edges(self.statement_keys, self.ecc)

    def graph_set(self, name: str) -> DataFrame:
        return getattr(self, name)
