"""Phrase mining, passage search and vector clustering against direct
computation on small made-up rows, odd ones included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentrix.llm import centroid_clusters, decontamination, phrase_mining
from sentrix.llm.storage import prepare

COMMON = ["the", "of", "in", "a", "New", "YORK", "Zürich", "x-ray", "don't"]


def made_up(rng, n):
    words = [rng.choice(COMMON) if rng.random() < 0.8 else f"w{rng.randrange(60)}" for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", ": "]) for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [None, "", " ,.\n", "the", "the of in", made_up(rng, 6000), "ha " * 700]
    texts += [made_up(rng, rng.randrange(1, 300)) for _ in range(40)]
    texts += texts[-6:] * 4
    return [(i if i % 13 else None, t, ["en", "fr", None, "und"][i % 4], "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    prepare(spark)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n int").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, top, minimum):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < minimum:
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            around = (q for q, b in f.items() if len(q) > len(p) and b >= minimum and 100 * b >= 80 * a)
            if not any(q[i:i + len(p)] == p for q in around for i in range(len(q))):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, minimum", [(2000, 5), (10, 30)])
def test_collocations(docs, rows, top, minimum):
    got = phrase_mining.collocations(docs, top, minimum=minimum)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = sorted(map(tuple, got.collect()))
    assert found == best_phrases(rows, top, minimum) and found


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 4 * 10**18
    phrases = spark.createDataFrame([("g", "a b", big - 1, 2), ("g", "a", big, 1), ("g", "b", big + 5, 1)],
                                    "group string, phrase string, f long, words int")
    assert phrase_mining._weakest_cuts(phrases).first()["score"] == 2000000 * (big - 1) // (2 * big + 5)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def covered(words, phrases, slack=0):
    """Positions inside a match of a phrase."""
    hit = set()
    for p in phrases:
        for s in range(len(words) - len(p) + 1):
            if all(w in words[max(0, s + i - slack):s + i + slack + 1] for i, w in enumerate(p)):
                hit.update(range(s, s + len(p)))
    return hit


@pytest.mark.parametrize("slack, width", [(0, 10), (0, 3), (2, 4)])
def test_contamination(spark, docs, rows, slack, width):
    source = words_of(rows[5][1])
    items = [(1, " ".join(source[500:540])), (2, "Zürich, X"), (10, None), (11, "--"), (12, "never seen anywhere at all"),
             (None, "ha HA ha"), (3, " ".join(source[530:560])), (3, "w1 w2"), (2, "Zürich, X")]
    phrases = defaultdict(set)
    for item, text in items:
        w = words_of(text)
        phrases[item] |= {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    expected = []
    for doc_id, text, *_ in rows:
        w = words_of(text)
        hits = {item: covered(w, p, slack) for item, p in phrases.items()}
        names = sorted(str(i) for i, h in hits.items() if h and i is not None)
        n_hit = len(set().union(*hits.values()))
        expected.append((doc_id, len(w), n_hit, len(names), names, n_hit > 0))
    tests = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, doc int")
    got = decontamination.contamination(docs, tests, width, slack)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert any(x[2] for x in expected)


def test_phrases_in_many_blocks(spark, docs, monkeypatch):
    items = docs.where("doc_id % 5 = 1").selectExpr("doc_id as item_id", "text")
    whole = sorted(map(tuple, decontamination.contamination(docs, items).collect()), key=repr)
    monkeypatch.setattr(decontamination, "BLOCK", 400)
    monkeypatch.setattr(decontamination, "STARTS", 50)
    assert sorted(map(tuple, decontamination.contamination(docs, items).collect()), key=repr) == whole


def test_clusters(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 4)), 1).tolist()
    rows = [(i, v, 3) for i, v in enumerate(vectors)] + [(7, vectors[7], 3), (None, [0.5] * 4, 3), (400, None, 3), (401, [1.0] * 3, 3),
                                                         (402, [1.0, None, 1.0, 1.0], 3), (403, [float("nan")] * 4, 3),
                                                         (404, [float("inf")] * 4, 3)]
    kept = [(i, [int(np.floor(64 * np.float32(x).astype(float))) for x in v]) for i, v, _ in rows
            if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None))[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(3):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if members[i] else c for i, c in enumerate(centroids)]
    inertia = Counter()
    for _, v in kept:
        inertia[nearest(v)[1]] += nearest(v)[0]
    expected = [(i, nearest(v)[1], nearest(v)[0], inertia[nearest(v)[1]], sum(inertia.values()),
                 hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest()) for i, v in kept]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = centroid_clusters.cluster(table, width=4)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 4], [-4, 0], [4, 0]])
    found = centroid_clusters.winners(np.array([[0, 0], [-1, 1], [1, 1], [9, 0]]), *centroid_clusters.bisectors(centroids))
    assert found.tolist() == [0, 1, 0, 0]


def test_empty_tables(spark, docs):
    assert phrase_mining.collocations(docs.limit(0)).count() == 0
    items = spark.createDataFrame([(1, "the of")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert not decontamination.contamination(docs, items.limit(0)).where("n_hit > 0 or contaminated or n_items > 0").count()
    assert centroid_clusters.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
