"""Page texts of documents: find a stated figure in the first pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leading_text(pages: DataFrame, doc_keys: Sequence[str], page: str, text: str,
                 max_pages: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Per document, the texts of its ``max_pages`` lowest pages joined by newlines.

    Null text counts as empty.  Only ``max_pages`` pages per document are
    gathered, whatever the document's length.
    """
    w = Window.partitionBy(*doc_keys).orderBy(F.col(page))
    first = pages.withColumn("_p", F.row_number().over(w)).where(F.col("_p") <= max_pages)
    entries = F.array_sort(F.collect_list(F.struct(F.col(page), F.coalesce(F.col(text), F.lit("")).alias("t"))))
    aggs = [F.array_join(F.transform(entries, lambda e: e["t"]), "\n").alias("text")]
    aggs += [F.min(c).alias(c) for c in carry]
    return first.groupBy(*doc_keys).agg(*aggs)


def first_match(text: F.Column, pattern: str, group: int = 1) -> F.Column:
    """The first match's group, or null when the pattern does not occur."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
