"""Each corpus operator against a direct computation on small made-up rows,
odd ones included: nulls, blank and long texts, repeats and clashing columns."""

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sentrix.llm import (fingerprints, html_text, language_id, packing, source_mix, token_counts, toxicity,
                         vector_search, warc)
from sentrix.llm.pieces import WordIds
from sentrix.llm.storage import prepare, scratch_path
from sentrix.llm.text import string_buffers

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("ba", "des", "fi", "gor", "hul", "j", "kem")]


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [None, "", "  \n", "one", "one two", "one two", "É ß 東京\x1c <|endoftext|> don't", "İstanbul İyi. Dİ-x", made_up(rng, 9000)]
    for _ in range(12):
        words = made_up(rng, 120).split()
        out += [" ".join(words), " ".join(words).upper(), " ".join(words[:115] + ["x"] * 5), " ".join(words[:60])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, size string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("held", [1_000_000, 20])
def test_word_ids(texts, tokenizer, monkeypatch, held):
    """Ids are the library's, also when the tables start anew; the model gets no cut twice while they don't."""
    monkeypatch.setattr("sentrix.llm.pieces.HELD", held)
    words, asked = WordIds(tokenizer), []
    encode = words.cuts.encode
    monkeypatch.setattr(words.cuts, "encode", lambda cuts: asked.extend(cuts.to_pylist()) or encode(cuts))
    for column in (texts[:20], texts[20:], [f"({t})" for t in texts]):
        ids, bounds = words.of(pa.array(column, pa.string()), 2)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == \
            [words.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in column]
    assert held == 20 or len(asked) == len(set(asked))


def test_token_counts_and_packing(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counts = {r["doc_id"]: r for r in token_counts.token_counts(docs, tokenizer, limit=100).collect()}
    assert {i: (len((t or "").encode()), len(x), len(x) > 100) for i, (t, x) in enumerate(zip(texts, ids))} == \
        {i: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for i, r in counts.items()}
    pieces = packing.pack_documents(docs, tokenizer, window=256).collect()
    whole = {i: b"" for i in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(whole[p["doc_id"]]) // 4 and p["length"] == len(p["ids"]) // 4 > 0
        whole[p["doc_id"]] += bytes(p["ids"])
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in whole.items()} == {i: x + [2] for i, x in enumerate(ids)}
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        end = 0
        for p in own:
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256 and end & (end - 1) == 0


def test_packing_puts_like_documents_together():
    rng = np.random.default_rng(0)
    shard = [rng.integers(1000 * (i % 2), 1000 * (i % 2) + 300, 64).astype("<u4") for i in range(40)]
    mates = {}
    for doc, _, _, sequence, _ in packing.pack_shard(shard, 256):
        mates.setdefault(sequence, set()).add(doc % 2)
    assert sum(len(m) == 1 for m in mates.values()) >= 0.8 * len(mates)


def test_packing_scores_all_terms():
    """Neighbours come in the order of their BM25 score for every term of a long document."""
    rng = np.random.default_rng(4)
    shard = [rng.zipf(1.3, n).clip(max=900).astype("<u4") for n in rng.integers(30, 400, 60)]
    sets, mean = [set(d.tolist()) for d in shard], np.mean([len(d) for d in shard])
    df = {t: sum(t in s for s in sets) for t in set().union(*sets)}

    def score(seed, doc):
        tf = {t: np.sum(shard[doc] == t) for t in sets[seed] & sets[doc]}
        return sum(np.log1p((60 - df[t] + 0.5) / (df[t] + 0.5)) * n * 2.2
                   / (n + 1.2 * (0.25 + 0.75 * len(shard[doc]) / mean)) for t, n in tf.items())

    index, used = packing.ShardIndex(shard, packing.Weights.of(shard)), np.arange(60) % 7 == 0
    for seed in range(0, 60, 7):
        found = index.neighbours(seed, used)
        assert sorted(found) == [d for d in range(60) if not used[d] and sets[seed] & sets[d]]
        scores = [score(seed, d) for d in found]
        assert scores == pytest.approx(sorted(scores, reverse=True), rel=1e-5)


def test_packing_finds_like_documents_anywhere(spark, tokenizer, monkeypatch):
    """Pairs that stand in different partitions, in more documents than fit in one shard, meet in a shard."""
    prepare(spark)
    monkeypatch.setattr(packing, "SHARD_DOCS", 100)
    rng = random.Random(8)
    topics = [[made_up(rng, 1).strip(",.") + str(i) for i in range(12)] for _ in range(8)]
    firsts = [" ".join(rng.choices(topics[i % 8], k=20)) for i in range(300)]
    rows = list(enumerate(firsts + [t + " end" for t in firsts]))
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), tokenizer, window=512)
    shard = {p["doc_id"]: p["sequence_id"] >> 32 for p in pieces.collect()}
    assert len(shard) == 600 and len(set(shard.values())) >= 6
    assert sum(shard[i] == shard[i + 300] for i in range(300)) > 240


def test_packing_splits_hot_leaves():
    limit = packing.SHARD_TOKENS
    assert packing.shards_of_leaves({0: (limit // 2, 5), 1: (limit // 2, 5), 3: (3 * limit, 9), 4: (1, packing.SHARD_DOCS)}) == \
        {0: (0, 1), 1: (0, 1), 3: (1, 3), 4: (4, 1)}


def test_fingerprints(docs, texts):
    own = [t or "" for t in texts]
    got = sorted(fingerprints.compare_with_edits(docs).collect(), key=lambda r: r["doc_id"])
    for r, a, b in zip(got, own, own[1:] + own[:1], strict=True):
        edited = a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert r["n_chars"] == len(a) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (a == edited)
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    for (r, a), (s, b) in itertools.combinations(zip(got, own), 2):
        assert (r["fingerprint"] == s["fingerprint"]) == (a == b)


def test_archives_round_trip(spark):
    pages = [(7, "http://a", "<p>same</p>"), (3, None, "<p>same</p>"), (5, "http://b\r\nX: y", None), (6, "u", ""),
             (8, "u", "é" * 300_000), (9, "u", "".join(map(chr, np.random.default_rng(1).integers(32, 9000, 200_000))))]
    path = warc.new_folder(scratch_path(spark, "test"))
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {int(r["record_id"]): r for r in warc.read(spark, path, split_bytes=5_000).collect()}
    assert len(got) == len(pages) == warc.read(spark, path).count()
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["refers_to"] == {7: "3", 6: "5"}.get(i)
        assert got[i]["payload"] == (None if i in (6, 7) else payload)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(6).astype("f4").tolist()) for i in range(90)]
    rows += [(100, rows[0][1]), (101, None), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (103, [float("nan")] * 6), (None, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    good = {i: np.floor(64 * np.array(v, "f4").astype(float)) for i, v in rows[:91]}
    expected = {(q, n + 1, i, -s) for q in good if q % 20 == 0 for n, (s, i) in enumerate(
        sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:20])}
    from pyspark.sql import functions as F
    assert {tuple(r) for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0).collect()} == expected


def test_main_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>Big &amp; small</h1></header><p>First  <b>bold</b>
      text.<p>Ok.</p><aside>Buy</aside><form>mail</form></article><div id="comments"><p>Nice!</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Big & small\nFirst bold text.\nOk."
    plain = "<div><a href=a>One</a> <a href=b>Two</a></div>" + "<p>A sentence that is long enough to count.</p>" * 3
    assert html_text.main_text(plain) == "\n".join(["A sentence that is long enough to count."] * 3)
    assert html_text.main_text("") == html_text.main_text("<p") == ""


def test_short_paragraphs_beside_a_long_one():
    """Pages without an article mark keep them; what stands beyond a menu or link line is left out."""
    text = ["Title", "By us.", "Short.", "A long paragraph. " * 200, "Brief.", "Ok.", "End."]
    body = "".join(f"<p>{t}</p>" for t in text)
    page = f"<div>Site</div><nav>Menu</nav><div>{body}</div><p><a href=x>Next page</a></p><div>(c)</div>"
    assert html_text.main_text(page) == "\n".join(t.strip() for t in text)


def test_wrappers_named_after_what_they_hold():
    """A class that mentions a sidebar, or a form around the page, doesn't hide the article."""
    article = "<h1>Title</h1><p>A paragraph that is long enough to be taken for text.</p>"
    text = "Title\nA paragraph that is long enough to be taken for text."
    for attributes in ('div class="content has-sidebar"', 'div class="sidebar-layout"', 'form id="page"'):
        page = f"<div>My site</div><{attributes}><nav>Menu.</nav>{article}<aside>Buy this now, it is cheap.</aside></{attributes[:4].strip()}>"
        assert html_text.main_text(page) == text
    long_footer = f"<p>Short.</p><footer>{'A footer that is longer than the text. ' * 5}</footer>"
    assert html_text.main_text(long_footer) == "Short."
    assert html_text.main_text(f"<nav>Menu</nav><div class='comments'>{article}</div>") == ""


def test_labels_around_plain_blocks():
    """Site name, menu words and copyright line of a page made of plain blocks."""
    text = ["The title", "A paragraph that is long enough to be taken for text.", "Short.", "Another paragraph, as long as the first one was."]
    for menu in ("Home News About", "Home News Sports Weather Finance Travel Contact About"):
        page = "".join(f"<div>{t}</div>" for t in ["My site", menu, *text, "Copyright 2020 My site. All rights reserved."])
        assert html_text.main_text(page) == "\n".join(text)


def test_unclosed_elements_take_time_in_line_with_length():
    import time

    def seconds(n):
        start = time.process_time()
        html_text.main_text("<i>" * n + "<p>Text.</b></p>" * n)
        return time.process_time() - start
    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(5_000), 0.01)


def test_languages(spark):
    rng = random.Random(5)
    say = {"aa": "lorem dolor amet sit", "bb": "zwölf boxkämpfer jagen", None: "lorem"}
    rows = [(i, " ".join(rng.choices(say[k].split(), k=12)), k) for i, k in enumerate(["aa", "bb"] * 30 + [None])]
    trees = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "AMET dolor"), (2, "Boxkämpfer"), (3, None), (4, "12 ?"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(odd, trees).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"] and all(0 <= s <= 1 for _, s in got.values())
    nothing = language_id.fit(odd.limit(0).selectExpr("*", "'x' as lang"))
    assert {r["lang_pred"] for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_toxicity(spark):
    """Texts with one of two made-up insults are toxic, also in a form not trained on."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        words = made_up(rng, 60).split()
        if i % 2:
            words[rng.randrange(60)] = rng.choice(["zwork", "zworkly", "vexig", "vexigen"])
        texts.append(" ".join(words))
        labels.append(i % 2)
    network = toxicity.train(texts[:300], np.array(labels[:300], np.float32), 0.5, steps=150)
    rows = [(i, t) for i, t in enumerate(texts[300:] + [None, "", "!!", texts[0] + " zworkest"])]
    got = [r["score"] for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), network)
           .orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == bool(y) for s, y in zip(got, labels[300:])]) > 0.95
    assert got[-4:-1] == [0, 0, 0] and got[-1] >= 0.3


def test_gradients():
    """Against finite differences, on texts of one window."""
    network = toxicity.Network.fresh()
    words = toxicity.Words(*string_buffers(pa.array(["lo mi ka " * 8, "nu pe ra"])))
    labels, texts = np.array([1.0, 0.0]), np.arange(2)

    def loss():
        _, gates = network.project(words)
        windows, _ = words.windows(texts)
        p = toxicity._sigmoid(network.pool(network.states(gates, windows), windows)[0].astype(float))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    gradients = network.gradients(words, texts, labels)
    for name in ("output", "attention", "bias", "state", "input", "char"):
        at = np.unravel_index(np.abs(gradients[name]).argmax(), gradients[name].shape)
        values = network.p[name]
        old, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = old + step
            losses.append(loss())
        values[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradients[name][at], rel=0.03, abs=1e-4), name


def test_source_mix(docs, texts):
    got = source_mix.mix(docs, slot_words=8).collect()
    sizes = {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, capped = {s: 1 + i % 3 for i, s in enumerate(names)}, set()
    while True:
        rest = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] for s in names}
        if not (over := {s for s in names if target[s] > 3 * sizes[s] + 1e-9}):
            break
        capped |= over
    for s in names:
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 5 * 8
    again = source_mix.mix(docs.repartition(5), slot_words=8).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in got)
    assert source_mix.mix(docs.where("text is null")).count() == 1
