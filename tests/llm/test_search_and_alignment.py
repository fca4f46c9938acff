"""Vector search, full-text search and token alignment against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicframe.llm.lexical_search import search_documents
from civicframe.llm.token_alignment import align_tokens
from civicframe.llm.vector_search import nearest_vectors

VECTORS = "vec_id bigint, embedding array<float>, query_id string, score string"
DOCS = "doc_id bigint, text string, score string, rank string, id string, terms string"


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(5)
    rows = [(i, [draw.choice([0.0, draw.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(400, rows[3][1]), (400, rows[3][1])]  # a repeated row that asks
    rows += [(500, []), (501, [1.0]), (600, None), (700, [1.0, None]), (701, [float("nan")]), (702, [float("inf"), 1.0]),
             (None, [1.0] * 6)]
    return rows


def test_nearest_vectors_equal_all_products(spark, vectors):
    table = spark.createDataFrame([(i, v, "extra", "extra") for i, v in vectors], VECTORS).repartition(3)
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0, 7).collect()
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in
             spark.createDataFrame(vectors, "vec_id bigint, v array<float>").collect()
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for place, (query, a) in enumerate(whole):
        if query % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for at, (i, b) in enumerate(whole) if at != place)
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_vector_search_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [2.0, -1.0])], "vec_id bigint, embedding array<double>")
    assert nearest_vectors(table, F.lit(True)).collect() == [(0, 1, 1, 1024 * 1024 * 3 // 2), (1, 1, 0, 1024 * 1024 * 3 // 2)]
    assert nearest_vectors(table, F.lit(None).cast("boolean")).isEmpty()
    assert nearest_vectors(table.limit(0), F.lit(True)).isEmpty()


def plain_search(docs, items, count):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def split(text):
        return term.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))

    bags = [(i, Counter(split(text))) for i, text in docs]
    n_docs, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    for item, text in items:
        found = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(split(text)) if bag[t])
            if score > 0:
                found.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:count], 1):
            yield item, rank, i, -score


def texts():
    draw = random.Random(9)
    letters = ["Ä", "é", "ß", "Tor", "tor", "a1", "naïve", "x", "Y", "日本", "it's", "co-op"]
    rows = [" ".join(draw.choice(letters) + str(draw.randrange(9)) * draw.randrange(2) for _ in range(draw.choice([1, 5, 40, 700])))
            for _ in range(150)]
    return rows + rows[:5] + [None, "", " -- ", "tor", "only\x7fonce"]


def test_search_equals_scoring_every_document(spark):
    docs = [(i * 3 % 500, t) for i, t in enumerate(texts())] + [(None, "tor a1")]
    items = [(0, "Tor a1 é é 日本"), (1, "x"), (2, None), (3, "absent"), (3, "only ONCE tor"), (None, "naïve-co"), (5, "")]
    table = spark.createDataFrame([(*row, "extra", "extra", "extra", "extra") for row in docs], DOCS).repartition(4)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    got = [tuple(row) for row in search_documents(table, queries, 12).collect()]
    assert sorted(got, key=str) == sorted(plain_search(docs, items, 12), key=str)
    assert search_documents(table.limit(0), queries).isEmpty()
    assert search_documents(table, queries.limit(0)).isEmpty()


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def byte_ranges(tokens):
    at, result = 0, []
    for token in tokens:
        result.append((at, at + len(token)))
        at += len(token)
    return result


def test_alignment_equals_comparing_all_tokens(spark):
    a_file, b_file = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    draw = random.Random(4)
    marks = ["a", "Hello", "wörld", " ", "  ", "\n", "\t", " ", "　", "'s", "12", "日本語", "🙂", "ñ", "<s>", "the",
             "<|endoftext|>", "</s>", "é", "!?", " the", " of", " ", "\x1c", "\r\n", "\u0085"]
    rows = ["".join(draw.choices(marks, k=draw.randrange(1, 60))) for _ in range(400)]
    rows += ["x ▁ y", "▁", " ", None, "", "a" * 3000, "the cat sat " * 500, rows[0], rows[0], "nul\x00byte"]

    decode = {letter: byte for byte, letter in enumerate(byte_letters())}
    links, want = Counter(), []
    for text in rows:
        whole = (" " + (text or "")).encode()
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[bytes(decode[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids[1]]]
        if not text or any(b"".join(t) != whole for t in tokens):
            want.append(None)
            continue
        spans = [byte_ranges(t) for t in tokens]
        found = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[",".join(str(i) for i, (_, e) in zip(side, span) if low < e <= high) for side, span in zip(ids, spans)]
                  for low, high in zip([0, *cuts], cuts)]
        links.update(found)
        want.append((len(ids[0]), len(ids[1]), len(cuts), found,
                     hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
    highest = Counter()
    for (_, y), count in links.items():
        highest[y] = max(highest[y], count)
    want = {(i, 0, 0, 0, 0, 0, 0, "") if w is None else
            (i, *w[:3], len(w[3]), sum(links[x] == highest[x[1]] for x in w[3]), sum(links[x] for x in w[3]), w[4])
            for i, w in enumerate(want)}
    table = spark.createDataFrame([(i, t, *["extra"] * 4) for i, t in enumerate(rows)], DOCS).repartition(3)
    assert set(map(tuple, align_tokens(table, a_file, b_file).collect())) == want
    assert align_tokens(table.limit(0), a_file, b_file).isEmpty()


def byte_letters():
    """Letter of each byte in byte-level vocabularies."""
    letters, beyond = [], 256
    for byte in range(256):
        shown = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        letters.append(chr(byte if shown else beyond))
        beyond += not shown
    return letters
