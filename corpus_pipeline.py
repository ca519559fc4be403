"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Every stage takes (spark, docs, folder) and returns a DataFrame. The folder holds the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last return the columns of
``documents``. Between stages the rows are written to the shared checkpoint folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.mixing import mix_documents
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.personal_data import redact_personal_data
from tillsight.llm.quality import drop_low_quality
from tillsight.llm.queries import table
from tillsight.operators.materialize import materialize, passing_work, remove_written, work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order and number of times that the mix sends them."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the mix, the one table that is left behind."""
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        written = work_folder(spark, f"corpus_{name.replace(' ', '_')}")
        with passing_work(spark):
            docs = materialize(stage(spark, docs, folder), written)
        if before:
            remove_written(spark, before)
        before = written
    return docs
