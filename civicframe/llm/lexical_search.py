"""Ranked full-text search over a length-stratified index.

A term found tf times in a document adds ``weight * impact(tf, m)`` to its score,
where m grows with the document's length.  Documents of equal m form a stratum,
and inside a stratum a term's postings are ordered by tf, so an impact is
computed once per term, stratum and tf.  The highest impacts bound what a
stratum can score: a query visits strata from the highest bound downwards and
stops where no document can reach its results any more.

The terms of every document are written first, since m and the weights depend on
the whole corpus.  Then runs of documents become parts of the index, queries meet
every part in blocks, and the best documents of all parts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.llm.arrays import pack, ranges, unpack
from civicframe.llm.words import byte_hashes, split_words, text_slices
from civicframe.session import saved
from civicframe.sources.tables import read_table

RESULTS = 50

_NO_TERM = bytes(b for b in range(128) if not chr(b).isalnum())
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_PART_POSTINGS = 200_000
_BLOCK_QUERIES = 256
_FIRST_STRATA = 8
_NO_ID = 2**63 - 1  # last among equal scores


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: the text, the term's 64-bit hash and its occurrences, in order of the texts."""
    words = split_words(texts, _NO_TERM)
    terms, place = np.unique(byte_hashes(_LOWER[words.data], words.starts, words.ends), return_inverse=True)
    pairs, tf = np.unique(words.text * len(terms) + place, return_counts=True)
    return pairs // max(1, len(terms)), terms.view(np.int64)[pairs % max(1, len(terms))], tf


def normaliser(length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """m of documents of some lengths: 100 at the mean length, 50 more or less for each mean length."""
    return 50 + 50 * length * documents // max(1, all_terms)


def _begins(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


_KEYS, _NUMBERS = ("ids", "terms"), ("first_cell", "cells", "strata", "docs", "impacts")


@dataclass
class Part:
    """Index of a run of documents: postings by term, stratum and tf.

    A cell holds a term's postings in one stratum; ``cells`` says where each begins
    in ``docs`` and ``impacts``, and ``first_cell`` where each term's cells begin.
    """

    ids: np.ndarray
    terms: np.ndarray
    first_cell: np.ndarray
    cells: np.ndarray
    strata: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, m: np.ndarray, docs: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> Part:
        levels, stratum = np.unique(m, return_inverse=True)
        known, term = np.unique(terms, return_inverse=True)
        group = term * len(levels) + stratum[docs]
        order = np.lexsort((tf, group))
        group, tf = group[order], tf[order]
        runs = _begins(group, tf)  # one impact for all documents of a stratum in which the term stands equally often
        impact = 1_000_000_000 * tf[runs] // (1000 * tf[runs] + 20 * levels[group[runs] % len(levels)])
        cells = _begins(group)
        return cls(ids, known, np.searchsorted(group[cells] // len(levels), np.arange(len(known) + 1)),
                   np.append(cells, len(group)), group[cells] % len(levels), docs[order],
                   np.repeat(impact, np.diff(np.append(runs, len(group)))))

    def search(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents with the ``count`` highest scores above 0, and the scores; ties to smaller ids."""
        place = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(place, len(self.terms) - 1)] == terms
        place, weights = place[known], weights[known]
        sizes = self.first_cell[place + 1] - self.first_cell[place]
        cells, weight = ranges(self.first_cell[place], sizes), np.repeat(weights, sizes)
        begin, length, strata = self.cells[cells], self.cells[cells + 1] - self.cells[cells], self.strata[cells]
        bounds = np.zeros(self.strata.max() + 1, np.int64)
        np.add.at(bounds, strata, weight * self.impacts[begin + length - 1])  # the highest tf comes last
        visits = np.argsort(-bounds, kind="stable")
        scores = np.zeros(len(self.ids), np.int64)
        least, at, step = 1, 0, _FIRST_STRATA
        while at < len(visits) and bounds[visits[at]] >= least:
            wave = np.zeros(len(bounds), bool)
            wave[visits[at:at + step]] = True
            chosen = wave[strata]
            postings = ranges(begin[chosen], length[chosen])
            np.add.at(scores, self.docs[postings], np.repeat(weight[chosen], length[chosen]) * self.impacts[postings])
            if len(scores) > count:
                least = max(1, int(np.partition(scores, -count)[-count]))
            at, step = at + step, 2 * step
        found = np.flatnonzero(scores >= least)
        best = found[np.lexsort((self.ids[found], -scores[found]))][:count]
        return self.ids[best], scores[best]


def document_terms(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Distinct terms of every whole text that has any: ``key``, ``length`` (with repeats), ``terms`` and ``tf``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z
    are lower-cased.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                owner, terms, tf = term_counts(texts)
                length = np.bincount(owner, weights=tf, minlength=len(texts)).astype(np.int64)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(length), pa.ListArray.from_arrays(ends, terms),
                     pa.ListArray.from_arrays(ends, tf.astype(np.int32))], names=["key", "length", "terms", "tf"])

    return docs.select(key.cast("bigint").alias("key"), F.col(text_col).cast("string")).mapInArrow(
        split, "key bigint, length bigint, terms array<bigint>, tf array<int>").filter("length > 0")


def _parts(index: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """The stratified index, one row per run of documents."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(2)).to_numpy(), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + _PART_POSTINGS, "right")))
                ids, length, terms, tf = batch.slice(at, to - at).columns
                part = Part.build(ids.fill_null(_NO_ID).to_numpy(), normaliser(length.to_numpy(), documents, all_terms),
                                  np.repeat(np.arange(to - at), pc.list_value_length(terms).to_numpy()),
                                  terms.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64))
                yield pa.RecordBatch.from_arrays([*(pa.array([getattr(part, name).tobytes()]) for name in _KEYS),
                                                  *(pa.array([pack(getattr(part, name))]) for name in _NUMBERS)],
                                                 names=[*_KEYS, *_NUMBERS])
                at = to

    return index.mapInArrow(build, ", ".join(f"{name} binary" for name in _KEYS + _NUMBERS))


def _query_blocks(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """The weighted terms of the numbered queries, in blocks of some hundred queries."""
    terms = saved(document_terms(queries, F.col("key"), "text").select("key", F.explode("terms").alias("term")),
                  "query-terms")
    found = (index.select(F.explode("terms").alias("term")).join(terms.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.count("*").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    lists = (terms.join(found.select("term", weight.alias("weight")), "term").groupBy("key")
             .agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    blocks = queries.count() // _BLOCK_QUERIES + 1
    return saved(lists.groupBy((F.xxhash64("key") % blocks).alias("block"))
                 .agg(F.collect_list(F.struct("key", "terms", "weights")).alias("queries")).select("queries"),
                 "query-blocks")


def search_documents(docs: DataFrame, queries: DataFrame, count: int = RESULTS, id_col: str = "doc_id",
                     text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``count`` best documents of each query: ``query_id_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Each term of a query counts once; only scores above 0 are results, so a null
    or empty query has none, and fewer documents may be found than wanted.  Equal
    scores go to the smaller id, documents without one last.  Repeated rows are
    documents and queries of their own.  Ids of documents must be whole numbers.
    """
    index = saved(document_terms(docs, F.col(id_col), text_col), "lexical-index")
    documents, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    numbered = saved(queries.select(F.monotonically_increasing_id().alias("key"), F.col(query_id_col).alias("query_id"),
                                    F.col(query_text_col).alias("text")), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                *stored, asked = (column[row] for column in batch.columns)
                part = Part(*(np.frombuffer(x.as_py(), np.int64) for x in stored[:2]),
                            *(unpack(x.as_py()) for x in stored[2:]))
                asked = asked.values
                keys, terms, weights = (asked.field(name) for name in ("key", "terms", "weights"))
                found = [part.search(t.values.to_numpy(), w.values.to_numpy(), count) for t, w in zip(terms, weights)]
                ids, scores = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys.to_numpy(), [len(best) for best, _ in found])), pa.array(ids),
                     pa.array(scores)], names=["key", "id", "score"])

    best = (_parts(index, documents, all_terms).crossJoin(_query_blocks(numbered, index, documents))
            .mapInArrow(search, "key bigint, id bigint, score bigint"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.join(numbered.select("key", "query_id"), "key").select(
        F.col("query_id").alias(query_id_col), "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
