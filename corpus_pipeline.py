"""From raw documents to a tokenised training corpus, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, sources are mixed to their target weights, and
the result is written as token files.  Each stage's output is written as
Parquet and read back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicframe.llm.decontamination import drop_leaks
from civicframe.llm.mixing import mix_documents
from civicframe.llm.simhash import drop_near_duplicates
from civicframe.llm.token_files import write_and_index
from civicframe.llm.toxicity import drop_toxic
from civicframe.session import saved
from civicframe.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects; it learns from the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and return the index read back from them."""
    return write_and_index(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
