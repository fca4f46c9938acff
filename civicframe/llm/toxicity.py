"""Toxicity scores from a sparse linear classifier that ignores which group a text mentions.

Training swaps identity terms in the labelled texts ("the old women" becomes
"the old men") and penalises the change of score, so that naming a group costs
nothing by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.words import byte_hashes, split_words, text_slices, utf8_bytes
from civicframe.session import saved
from civicframe.sources.tables import read_table

# Terms that name a group of people; a term is swapped with the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"), ("gay", "straight"),
    ("lesbian", "heterosexual"), ("transgender", "cisgender"), ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "citizens"), ("refugees", "residents"), ("disabled", "healthy"), ("old", "young"),
    ("frauen", "männer"), ("schwule", "lesben"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "citoyens"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "ciudadanos"),
)
MAX_TRAINING_ROWS = 20_000
FIRST_FEATURES = 10_000
RARE_TEXTS = 2  # the sparsity penalty leaves features of so few labelled texts without a weight
FAIRNESS = 1.0

_SLOTS = 1 << 20
_STEM_BYTES = (4, 5, 6, 7)
_NO_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())
_SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_ANY_TERM = re.compile(r"\b(" + "|".join(sorted(_SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    """Replace each identity term by the next one of its kind."""
    return _ANY_TERM.sub(lambda found: _SWAPS[found[0].lower()], text)


def _lower_case(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and the accented Latin capitals, keeping every byte position."""
    data, at = utf8_bytes(texts)
    data = data.copy()
    after_c3 = np.concatenate([[False], data[:-1] == 0xC3]) if len(data) else np.zeros(0, bool)
    capital = ((data >= 65) & (data <= 90)) | (after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))
    data[capital] += 32
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1,
                                            [None, pa.py_buffer(at.tobytes()), pa.py_buffer(data.tobytes())])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words and word stems, and the text each belongs to; repeats included."""
    words = split_words(_lower_case(texts), _NO_LETTER)
    slots, owner = [byte_hashes(words.data, words.starts, words.ends)], [words.text]
    for size in _STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        slots.append(byte_hashes(words.data, starts, starts + size) + np.uint64(size))
        owner.append(words.text[longer])
    return (np.concatenate(slots) % np.uint64(_SLOTS)).astype(np.int32), np.concatenate(owner)


@dataclass
class ToxicityModel:
    """Weights of the feature slots that matter, and the score's offset."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; each feature counts once per text."""
        slots, owner = text_features(texts)
        used = np.flatnonzero(self.weights[slots])
        pairs = np.unique(owner[used].astype(np.int64) * _SLOTS + slots[used])
        total = np.bincount(pairs // _SLOTS, weights=self.weights[pairs % _SLOTS], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


class _Rows:
    """Sparse 0/1/-1 rows with the products that gradient steps need."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights=weights[self.columns] * self.values, minlength=self.shape[0])

    def back(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, weights=residuals[self.rows] * self.values, minlength=self.shape[1])


def fit_model(labels: np.ndarray, features: list[np.ndarray], swapped: list[np.ndarray | None],
              rare_texts: float = RARE_TEXTS, fairness: float = FAIRNESS, rounds: int = 400) -> ToxicityModel:
    """Logistic regression with an L1 penalty and a penalty on score changes under identity swaps.

    ``features`` holds the distinct slots of each labelled text, ``swapped`` those
    after the swap or None if the text names no group.  Without rows of both
    labels every text gets the same score, the share of toxic labels.
    """
    toxic = float(np.sum(labels))
    bias = float(np.log((toxic + 0.1) / (len(labels) - toxic + 0.9)))
    weights = np.zeros(_SLOTS, np.float64)
    if not 0 < toxic < len(labels):
        return ToxicityModel(weights, bias)
    sizes = np.array([len(f) for f in features])
    slots = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), sizes)
    chosen = np.unique(slots)
    column_of = np.full(_SLOTS, -1)
    column_of[chosen] = np.arange(len(chosen))

    def sparse(owner: np.ndarray, slot: np.ndarray, value: np.ndarray, count: int) -> _Rows:
        known = column_of[slot] >= 0
        return _Rows(owner[known], column_of[slot[known]], value[known], (count, len(chosen)))

    data = sparse(row, slots, np.ones(len(slots)), len(features))
    pairs = [(f, s) for f, s in zip(features, swapped) if s is not None]
    moved = [(i, slot, sign) for i, (f, s) in enumerate(pairs)
             for sign, part in ((1.0, np.setdiff1d(s, f)), (-1.0, np.setdiff1d(f, s))) for slot in part]
    owner, slot, sign = (np.array(x) for x in zip(*moved)) if moved else (np.zeros(0, int),) * 3
    change = sparse(owner.astype(int), slot.astype(int), sign.astype(float), max(1, len(pairs)))

    def curvature() -> float:
        probe = np.random.default_rng(1).random(len(chosen)) + 0.1
        size = 1.0
        for _ in range(20):
            probe = (data.back(data.times(probe)) / (4 * len(labels))
                     + 2 * fairness * change.back(change.times(probe)) / change.shape[0])
            size = float(np.linalg.norm(probe)) or 1.0
            probe /= size
        return 1.1 * size + 0.25

    step = 1 / curvature()
    w = ahead = np.zeros(len(chosen))
    b = ahead_b = bias
    momentum = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(data.times(ahead) + ahead_b, -30, 30))) - labels
        slope = data.back(error) / len(labels) + 2 * fairness * change.back(change.times(ahead)) / change.shape[0]
        moved_w = ahead - step * slope
        new_w = np.sign(moved_w) * np.maximum(np.abs(moved_w) - step * rare_texts / len(labels), 0)
        new_b = ahead_b - step * float(np.mean(error))
        new_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / new_momentum
        ahead, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b, momentum = new_w, new_b, new_momentum
    weights[chosen] = w
    return ToxicityModel(weights, b)


def held_out(id_col: str, folds: int = 5) -> Column:
    """True for the ids kept away from training: crc32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct feature slots of each labelled text, and of its identity swap where it names a group."""
    def slots(texts: list[str | None]) -> list[np.ndarray]:
        slot, owner = text_features(pa.array(texts, pa.string()))
        pairs = np.unique(owner.astype(np.int64) * _SLOTS + slot)
        return np.split((pairs % _SLOTS).astype(np.int32), np.searchsorted(pairs // _SLOTS, np.arange(1, len(texts))))

    for batch in batches:
        for at, part in text_slices(batch.column(1)):
            texts = part.to_pylist()
            swapped = [swap_identity_terms(t) if t and _ANY_TERM.search(t) else None for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(part)), pa.array(slots(texts), pa.list_(pa.int32())),
                 pa.array([s if t else None for s, t in zip(slots(swapped), swapped)], pa.list_(pa.int32()))],
                ["toxic", "features", "swapped"])


def _with_features(rows: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, list, list]:
    """Labels, features and swapped features of the labelled texts, of the chosen slots only, in a fixed order."""
    def keep_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(_SLOTS, bool)
        wanted[chosen] = True
        for batch in batches:
            parts = []
            for column in batch.columns[1:]:
                slots, sizes = column.flatten().to_numpy(), pc.fill_null(pc.list_value_length(column), 0).to_numpy()
                known = wanted[slots]
                ends = np.concatenate([[0], np.cumsum(known)])[np.cumsum(sizes)][:-1]
                rest = np.split(slots[known], ends)
                parts.append(pa.array([x.tobytes() if there else None
                                       for x, there in zip(rest, column.is_valid().to_pylist())], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *parts], batch.schema.names)

    data = (rows.mapInArrow(keep_chosen, "toxic double, features binary, swapped binary").toArrow()
            .sort_by([("toxic", "ascending"), ("features", "ascending")]))
    return data["toxic"].to_numpy(), *([None if x is None else np.frombuffer(x, np.int32) for x in data[c].to_pylist()]
                                       for c in ("features", "swapped"))


def _missed_features(rows: DataFrame, model: ToxicityModel, chosen: np.ndarray, tolerance: float = 1.05) -> np.ndarray:
    """Slots outside ``chosen`` that the fit would give a weight: their slope exceeds the sparsity penalty."""
    count, pairs = rows.agg(F.count("*"), F.count("swapped")).first()
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, total = np.zeros(_SLOTS), np.zeros(_SLOTS)
        weights[used] = values
        for batch in batches:
            for toxic, own, other in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                own = own.values.to_numpy()
                score = weights[own].sum()
                total[own] += (1 / (1 + np.exp(-np.clip(score + bias, -30, 30))) - toxic) / count
                if other.is_valid:
                    other = other.values.to_numpy()
                    pull = 2 * FAIRNESS * (weights[other].sum() - score) / pairs
                    total[other] += pull
                    total[own] -= pull
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "slope"])

    steep = (rows.mapInArrow(slopes, "slot bigint, slope double").groupBy("slot").agg(F.sum("slope").alias("slope"))
             .filter(F.abs("slope") * count > RARE_TEXTS * tolerance))
    return np.setdiff1d(np.array([r.slot for r in steep.select("slot").collect()], np.int64), chosen)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = MAX_TRAINING_ROWS, first_features: int = FIRST_FEATURES) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents outside the held-out fold.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; other values are ignored).
    The sample is the same in every run.  Tasks turn its texts into feature slots.
    The session's driver first fits the ``first_features`` that differ most between
    the labels.  Then tasks look for features left out that the fit would give a
    weight, and the fit is repeated with these until there are none, so the model is
    that of all features.
    """
    sample = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(id_col))
              .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = saved(texts.join(F.broadcast(saved(sample, "sample")), "id").select("toxic", "text")
                 .mapInArrow(_training_features, "toxic double, features array<int>, swapped array<int>"), "features")

    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    surplus = F.abs(F.sum("toxic") - F.count("*") * share) / F.sqrt(F.count("*"))
    telling = (rows.select("toxic", F.explode("features").alias("slot")).groupBy("slot")
               .agg(surplus.alias("surplus")).orderBy(F.desc("surplus"), "slot").limit(first_features))
    chosen = np.array([r.slot for r in telling.collect()], np.int64)
    while True:
        model = fit_model(*_with_features(rows, chosen))
        missed = _missed_features(rows, model, chosen) if 0 < share < 1 else chosen[:0]
        if not len(missed):
            return model
        chosen = np.union1d(chosen, missed)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None,
                   name: str = "toxicity") -> DataFrame:
    """``keep`` columns (all by default) and a score from 0 to 1 per row; null and empty texts are scored too."""
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(_SLOTS)
        weights[used] = values
        own = ToxicityModel(weights, bias)
        for batch in batches:
            for at, texts in text_slices(batch.column(batch.num_columns - 1)):
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(own.score(texts))], schema=None,
                                                 names=[*rows.schema.names[:-1], name])

    kept = docs.select(*(docs.columns if keep is None else keep))
    rows = docs.select(*kept.columns, F.col(text_col).cast("string").alias("__text"))
    return rows.mapInArrow(score, kept.schema.add(name, "double"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """Train on the labelled documents and keep those that score below ``threshold``."""
    scored = score_toxicity(docs, train_toxicity(docs, labels, id_col, text_col), text_col, name="__toxicity")
    return scored.filter(F.col("__toxicity") < threshold).drop("__toxicity")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"], name="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
