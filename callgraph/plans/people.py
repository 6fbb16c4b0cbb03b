"""Who is the same person: speakers whom the source lists anew in every
transcript, recognised by name and employer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgraph.functions.scalars import words
from callgraph.operators.graph_algorithms import bipartite_components


def _composed(text: Column) -> Column:
    """Unicode NFC: an accent stored as a character of its own joins its letter."""
    def composed(part: pd.Series) -> pd.Series:
        return part.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
    return F.pandas_udf(composed, "string")(text)


def _comparable(text: Column) -> Column:
    """The words of a name or employer, without case."""
    return words(_composed(F.lower(text)))


def _without_initials(name: Column) -> Column:
    """Words of a name without single letters (``j`` or ``j.``) between the first and the last."""
    return F.filter(name, lambda w, i: (i == 0) | (i == F.size(name) - 1) | ~w.rlike(r"^\p{L}\.?$"))


def speaker_resolution(component: DataFrame, person: DataFrame) -> DataFrame:
    """Each speaker of a transcript (``speaker_id``, the lowest component id) with
    ``person_id``, the lowest speaker id of the same person.

    Speakers are the same person if they share a name and employer, directly or
    through others. Names agree without regard to case, spacing, the way accents
    are stored and middle initials. A null or blank name or employer links nobody,
    so a speaker may stand alone. Components without a person id have no speaker.

    Each distinct pair of name and employer is made comparable once. It is then
    known by its lowest speaker, so the links that the search for connected
    speakers moves around are two numbers each, however many transcripts name the
    pair.
    """
    spoken = component.where("transcriptpersonid is not null")
    speakers = (spoken.groupBy("transcriptid", "transcriptpersonid")
                .agg(F.min("transcriptcomponentid").alias("speaker_id")))
    statements = (spoken.select("transcriptid", "transcriptpersonid", "transcriptcomponentid")
                  .join(speakers, ["transcriptid", "transcriptpersonid"])
                  .select("transcriptcomponentid", "speaker_id"))
    records = (person.select("transcriptcomponentid", "transcriptpersonname", "companyofperson").dropna()
               .join(statements, "transcriptcomponentid")
               .select("transcriptpersonname", "companyofperson", "speaker_id").distinct())
    lowest = (records.groupBy("transcriptpersonname", "companyofperson").agg(F.min("speaker_id").alias("lowest"))
              .withColumn("name", _comparable(F.col("transcriptpersonname")))
              .withColumn("employer", _comparable(F.col("companyofperson")))
              .where((F.size("name") > 0) & (F.size("employer") > 0))
              .withColumn("name", _without_initials(F.col("name"))))
    same = lowest.groupBy("name", "employer").agg(F.min("lowest").alias("known_by"))
    links = (lowest.join(same, ["name", "employer"]).select("transcriptpersonname", "companyofperson", "known_by")
             .join(records, ["transcriptpersonname", "companyofperson"]).select("known_by", "speaker_id"))
    return (bipartite_components(speakers.select("speaker_id"), links, "speaker_id", "known_by")
            .withColumnRenamed("component", "person_id"))
