"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicframe.llm import (chat, components, decontamination, fingerprints, html_text, mixing, simhash, substrings,
                            token_counts, token_files, toxicity)
from civicframe.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, lang string, size string, id string, draw string"


def words(draw, count, vocabulary=400):
    return [f"w{draw.randrange(vocabulary)}é" for _ in range(count)]


def corpus():
    """Texts with copies, near copies, shared passages, repeats inside a text, and odd rows."""
    draw = random.Random(3)
    shared, base = words(draw, 50), words(draw, 300)
    texts = [" ".join(words(draw, n)) for n in (1, 3, 4, 34, 35, 36, 200, 900)]
    texts += [" ".join(base), " \n".join(base), " ".join(base[:150] + ["changed"] + base[151:])]
    texts += [" ".join(words(draw, 20) + shared + words(draw, k)) for k in (0, 5, 77)]
    texts += [" ".join(shared + ["x"] + shared), "a " * 5000, "ab " * 40, None, "", " \t\n", "A B C", "a b c"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, ["x", "y", None][i % 3], None, "extra", "extra", "extra") for i, t in enumerate(corpus())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def plain_simhash(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    assert {k: r.fingerprint % 2**64 for k, r in rows.items()} == prints
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in rows.items()} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    draw = random.Random(12)
    a, b, c, d, e = (" ".join(words(draw, 60, 10**6)) for _ in range(5))
    rows = [(None, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "w"), (1, c, "x"), (2, c, "x"), (2, d, "x"),
            (3, e, "x"), (3, e, "x"), (None, e, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {tuple(r) for r in kept.collect()} == {(None, a, "x"), (None, b, "w"), (1, c, "x"), (2, d, "x"), (3, e, "x")}
    assert kept.count() == 5


def test_close_pairs_connect_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 8)
    draw = np.random.default_rng(1)
    values = {int(v) for v in draw.integers(0, 2**62, 300)} | {5 << 40 | int(v) for v in draw.integers(0, 2**9, 300)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    found = {r.node: r.component for r in components.connected_components(simhash.close_pairs(prints)).collect()}
    dense = {v for v in values if v >> 9 == 5 << 31}
    assert {found[v] for v in dense} == {min(dense)} and set(found) == dense


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(900, 901), (901, 900), (7, 7), (None, 3)], "a bigint, b bigint"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_repeated_passages_equal_brute_force(docs, no_docs):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen: dict = {}
    for doc, found in texts.items():
        for i in range(len(found) - 34):
            seen.setdefault(tuple(found[i:i + 35]), []).append((doc, i))
    covered = {(doc, i + k) for places in seen.values() if len(places) > 1 for doc, i in places for k in range(35)}
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, with_text=True).collect()}
    for doc, found in texts.items():
        kept = " ".join(w for i, w in enumerate(found) if (doc, i) not in covered)
        assert (rows[doc].n_words, rows[doc].kept) == (len(found), kept)
        assert rows[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    plain = substrings.remove_repeated_passages(docs)
    assert {r.doc_id: r.kept_sha256 for r in plain.collect()} == {k: r.kept_sha256 for k, r in rows.items()}
    assert substrings.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_in_rows_without_an_id_of_their_own(spark):
    draw = random.Random(8)
    shared, *own = (" ".join(words(draw, 60, 10**6)) for _ in range(5))
    # A unique text stands at the places where another row with the same id has the repeated one.
    rows = [(None, f"{shared} {own[0]}"), (None, f"{own[1]} {own[2]}"), (4, shared), (4, own[3]), (5, "x"), (5, "x"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = substrings.remove_repeated_passages(table, with_text=True).collect()
    want = [(None, own[0]), (None, f"{own[1]} {own[2]}"), (4, ""), (4, own[3]), (5, "x"), (5, "x"), (None, "")]
    assert sorted((str(r.doc_id), r.kept) for r in kept) == sorted((str(i), t) for i, t in want)
    copies = substrings.remove_repeated_passages(table.filter("doc_id = 4").unionByName(table.filter("doc_id = 4")))
    assert [r.n_removed for r in copies.collect()] == [60] * 4


def test_mix_meets_targets_and_repeats_documents(spark, docs, no_docs):
    sources = spark.createDataFrame([("a", 100, 1), ("b", 10, 2), (None, 40, 3), ("c", 0, 1)],
                                    "source string, source_size bigint, weight int")
    targets = {r.source: r.target for r in mixing.share_budget(sources).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 30.0, None: 90.0, "c": 0.0})

    big = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "b").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 13).cast("int")).alias("text"))
    sized = mixing.size_documents(big)
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sized, mixing.cycled_weights(sized)))
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                         F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 13 and r.most <= 3
    first, second = mixing.mix_documents(docs), mixing.mix_documents(docs.repartition(5))
    assert first.columns == docs.columns
    assert sorted(r.doc_id for r in first.collect()) == sorted(r.doc_id for r in second.collect())
    assert mixing.mix_documents(no_docs).count() == 0


def test_leaks_equal_brute_force(spark, docs, no_docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    draw = random.Random(9)
    long = next(t for t in texts.values() if t and len(t.split()) == 900).split()
    near = [w if i % 60 else "other" for i, w in enumerate(long[100:200], 1)]
    items = {0: " ".join(long[10:40]).upper(), 1: " ".join(near), 2: " ".join(words(draw, 30)), 3: None, 4: "...",
             5: "a b c", 6: " ".join(long[300:315] + words(draw, 15))}

    def shingles(text):
        found = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    want = {(d, i) for d, t in texts.items() for i, q in items.items()
            if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    rows = decontamination.leaked_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and {0, 1, 5} <= {i for _, i in want}
    kept = decontamination.drop_leaks(docs, table)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(texts) - {d for d, _ in want}
    assert decontamination.leaked_items(no_docs, table).count() == 0
    assert decontamination.drop_leaks(docs, table.limit(0)).count() == docs.count()


def test_leaks_in_rows_without_an_id_of_their_own(spark):
    draw = random.Random(13)
    item, other, clean, more = (" ".join(words(draw, 20, 10**6)) for _ in range(4))
    half, rest = item.split()[:12], other.split()[:12]
    rows = [(None, f"{clean} {item}"), (None, clean), (1, f"{item} {more}"), (1, more), (2, " ".join(half)),
            (2, " ".join(item.split()[8:])), (3, f"{more} {other}"), (4, " ".join(half + rest))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(None, item), (None, other)], "item_id int, text string")
    found = decontamination.leaked_items(docs, items).collect()
    assert sorted((str(r.doc_id), r.item_id, r.shared) for r in found) == [("1", None, 16), ("3", None, 16), ("None", None, 16)]
    kept = {tuple(r) for r in decontamination.drop_leaks(docs, items).collect()}
    assert kept == {rows[i] for i in (1, 3, 4, 5, 7)}


def test_token_files_round_trip(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 2000)
    path, folder = tokenizer("word_bpe_49k.json"), scratch_path(spark, "tokens")
    token_files.write_token_files(docs, folder, path)
    library = Tokenizer.from_file(path)
    start = 0
    index = {r.doc_id: r for r in token_files.token_index(spark, folder).collect()}
    stored = {r.doc_id: r.ids for r in token_files.read_token_files(spark, folder).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert stored[r.doc_id] == ids
        assert tuple(index[r.doc_id][1:]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert {r.doc_id for r in token_files.read_token_files(spark, folder, [7, 49]).collect()} == {7, 49}

    content = max((bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect()), key=len)
    _, frames, _ = token_files.read_seek_table(content)
    broken = bytearray(content)
    broken[int(frames["at"][0]) + 9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_documents(bytes(broken)))
    assert token_files.write_and_index(no_docs, path).count() == 0


def test_token_counts_equal_the_library(docs, no_docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "l", "é", " ", "  ", "\n", "\t", "1", "!", "'s", "<|endoftext|>", "漢", "\xa0", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + [None, " " * 700, "'r", "x'l"]
    with open(path, encoding="utf-8") as file:
        counted = token_counts.TokenCounter(file.read()).count(texts)
    assert counted.tolist() == [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = token_counts.count_tokens(docs, path)
    assert rows.columns == [*docs.columns, "n_tokens"]
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows.collect())
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_toxicity_on_held_out_texts_and_identity_terms(spark, no_docs):
    draw = random.Random(4)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        text = words(draw, 30)
        # In the labelled texts a group is mentioned more often where the label is 1.
        text += ["insulting"] if toxic else []
        text += ["muslims"] if draw.random() < (0.6 if toxic else 0.1) else []
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    texts = table.select("doc_id", "text")
    model = toxicity.train_toxicity(texts, table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(texts, model).join(table.select("doc_id", "toxic"), "doc_id")
    held = scored.filter(toxicity.held_out("doc_id")).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in held]) > 0.97
    neutral, swapped, empty = model.score(pa.array(["the muslims w1é", "the christians w1é", None]))
    assert abs(neutral - swapped) < 0.05 and neutral < 0.3 and 0 <= empty < 0.5
    assert toxicity.swap_identity_terms("Old Women") == "young men"
    assert toxicity.drop_toxic(no_docs, table.select("doc_id", "toxic").limit(0)).count() == 0


def test_fingerprints_recover_the_changed_passages():
    draw = random.Random(6)
    lines = [" ".join(words(draw, 3)) for _ in range(400)]
    old = ["\n".join(lines), "same", None, "", " ".join(words(draw, 500))]
    new = ["\n".join([*lines[:200], "one new line", *lines[201:]]), "same", "", "x", " ".join(words(draw, 500))]
    prints = [fingerprints.fingerprint_texts(pa.array(x)) for x in (old, new)]
    digest, pair, sign, total = fingerprints.differing_passages(*prints)
    (a, a_pair), (b, b_pair) = (fingerprints.passage_digests(pa.array(x)) for x in (old, new))
    for i in range(len(old)):
        left, right = set(a[a_pair == i].tolist()), set(b[b_pair == i].tolist())
        assert set(digest[(pair == i) & (sign == 1)].tolist()) == left - right
        assert set(digest[(pair == i) & (sign == -1)].tolist()) == right - left
        assert total[i] == len(left) + len(right)
    near = fingerprints.likeness(*prints)
    assert near[0] > 0.98 and near[1:3].tolist() == [1, 1] and near[3] == 0 and near[4] < 0.2
    prints = fingerprints.fingerprint_texts(pa.array(["a b", "a b", "a c", None, ""]))
    assert prints[0] == prints[1] != prints[2] and prints[3] == prints[4]


def test_fingerprints_compare_texts_of_any_length():
    draw = random.Random(7)
    texts = [" ".join(words(draw, draw.choice([0, 1, 5, 40, 300, 4000]))) for _ in range(120)]
    left, right = pa.array(texts), pa.array([draw.choice(texts) + draw.choice(["", " more", "\n" + t]) for t in texts])
    digests, owner = zip(*(fingerprints.passage_digests(x) for x in (left, right)))
    near = fingerprints.likeness(fingerprints.fingerprint_texts(left), fingerprints.fingerprint_texts(right))
    for i in range(len(texts)):
        a, b = (set(d[o == i].tolist()) for d, o in zip(digests, owner))
        assert near[i] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)


def test_chat_logs_fold_and_read_back(spark):
    control = "</s>[INST] <|im_end|> <\\|x [/INST]<"
    rows = [(1, 0, "m0", "start", "user", control), (1, 1, "m1", "start", "assistant", "dra"),
            (1, 2, "m1", "delta", None, "ft"), (1, 3, "m1", "regenerate", None, "fi"), (1, 4, "m1", "delta", None, "nal é"),
            (1, 5, "m0", "edit", None, control + "!"), (1, 6, "m2", None, None, None), (2, None, "m", "delta", "assistant", "x")]
    events = spark.createDataFrame(rows, "conv_id int, seq int, message_id string, kind string, role string, text string")
    read = chat.format_chat_logs(events.repartition(4)).select(
        "conv_id", "formatted", chat.read_turns().alias("turns"), chat.read_learned_text().alias("learned"))
    found = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", control + "!"), ("assistant", "final é"), ("", "")]
    assert (found[1].learned, found[2].learned) == ("final é", "x")
    assert "</s>" not in found[1].formatted and found[1].formatted.count("<|im_end|>") == 3
    assert chat.format_chat_logs(events.limit(0)).count() == 0


def test_main_text_on_unseen_layouts(spark):
    model = html_text.default_model()
    right = total = 0
    for html in html_text.labelled_pages(100, seed=99):
        nodes = html_text.parse_page(html).nodes
        labels = [False]
        for node in nodes[1:]:
            labels.append(labels[node.parent] if node.label is None else node.label == "main")
        for node, likely, label in zip(nodes, model.probabilities(nodes), labels):
            total += bool(node.text)
            right += bool(node.text) and (likely > 0.5) == label
    assert right / total > 0.98
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a>Menu</a></ul></nav>"
            "<div class=cookie><p>We use cookies</p></div><article><h1>Head &amp; tail</h1><p><b>One\n two<br>three"
            "<p>Four</p><div class=ad>Buy</div></article><section class=comments><p>Nice post</p></section>"
            "<footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages, keep=["page_id"]).collect()}
    assert texts == {1: "Head & tail\n\nOne two three\n\nFour", 2: "", 3: "", 4: ""}


def test_a_head_without_end_tag_keeps_the_page():
    model = html_text.default_model()
    article = "<article><h1>Title</h1><p>One two three</article>"
    hidden = "<title>t</title><noscript><img src=x><iframe></iframe><p>No script</p></noscript><style>p {}</style>\n"
    for start in ("<body>", "", "<noscript><body>", "<img>", "</head><body>"):
        assert html_text.main_text(f"<html><head>{hidden}{start}{article}", model) == "Title\n\nOne two three"
    page = html_text.parse_page(f"<head>{hidden}Bare text<p>and more")
    assert " ".join(text for _, text in page.pieces).split() == ["Bare", "text", "and", "more"]


def exact_probabilities(nodes, model):
    """Marginals by summing over every labelling of a small tree whose root is frame."""
    sums, total, weights = np.zeros(len(nodes)), 0.0, model.weights(nodes)
    for kinds in itertools.product(range(3), repeat=len(nodes) - 1):
        kinds = (html_text.FRAME, *kinds)
        places = [(kinds[n.parent], kind) for n, kind in zip(nodes[1:], kinds[1:])]
        if all(place in html_text.PLACES for place in places):
            chance = np.exp(sum(w[html_text.PLACES.index(place)] for w, place in zip(weights[1:], places)))
            total += chance
            sums += chance * (np.array(kinds) == html_text.MAIN)
    return sums / total


def test_message_passing_gives_exact_marginals():
    model = html_text.default_model()
    nodes = html_text.parse_page("<div><p>a</p><div class=text><p>b c</p><ul><li>d</li></ul></div></div><nav>x</nav>").nodes
    assert model.probabilities(nodes) == pytest.approx(exact_probabilities(nodes, model).tolist())


def test_token_counts_of_letters_from_every_script():
    """Letters that newer Unicode versions added are letters to the tokenizer, whatever Python takes them for."""
    path = tokenizer("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        counter = token_counts.TokenCounter(source.read())
    library = Tokenizer.from_file(path)
    draw = random.Random(12)
    points = [c for c in range(0x32400) if not 0xD800 <= c < 0xE000]
    texts = ["".join(chr(draw.choice(points)) + draw.choice(["", "", " ", "a", "1", "'s", "!"]) for _ in range(60))
             for _ in range(3000)]
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


PAGE_PARTS = [
    ('<div class="wrap"><div class="mw-parser-output">{}</div></div>', "unknown class words"),
    ("<div>" * 3000 + "{}" + "</div>" * 3000, "deep nesting"),
    ("<article>{}<footer>Filed under news by the editor</footer></article>", "footer"),
    ("<article>{}<form>Your name <input> and your mail <input></form></article>", "form"),
    ("<article><nav><a>Part one</a> <a>Part two</a></nav>{}</article>", "menu"),
    ("<article><header>By our own reporter, today</header>{}<aside>Read this other story of ours</aside></article>", "header, aside"),
    ('<main><section class="xq">{}</section><section class="comments"><p>I do not agree with this at all</p></section></main>',
     "comments"),
]


@pytest.mark.parametrize("around", [p for p, _ in PAGE_PARTS], ids=[name for _, name in PAGE_PARTS])
def test_articles_without_what_stands_around_them(around):
    """Made-up pages: the article is found by its text, and other parts inside it are left out."""
    lines = ["A title", "The first paragraph tells what happened, where and to whom it did.", "Then come the details, at length, "
             "with numbers and names.", "Short end."]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    html = f"<body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>{around.format(article)}<footer>Imprint</footer>"
    assert html_text.main_text(html, html_text.default_model()) == "\n\n".join(lines)


def test_silent_elements_leave_the_line_whole():
    html = ("<article><h1>On lines</h1><p>See <svg><g><path></path></g></svg> this<script>x()</script> super<wbr>market, and<br>"
            "go <button>Buy</button>on with the text of the line.</p></article>")
    assert html_text.main_text(html, html_text.default_model()) == (
        "On lines\n\nSee this supermarket, and go on with the text of the line.")
