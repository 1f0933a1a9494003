"""The stages from raw documents to packed sequences, and the queries that
learn from part of their documents, on made-up rows with odd ones among them:
nulls, blank texts, repeated rows, missing and repeated ids, clashing columns."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from sentrix.llm import queries
from sentrix.llm.storage import prepare

CLASHING = ("score", "size", "taken", "component_id", "lang_pred", "toxic", "row", "label")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)

# Made-up words for the test: two languages, and insults that make a text toxic.
NORTH = [a + b for a in ("ka", "lo", "mi", "nu") for b in ("ba", "des", "fi", "gor", "hul")]
SOUTH = [a + b for a in ("tzu", "wex", "yq", "zo") for b in ("vv", "xi", "yth", "wow", "zzu")]
INSULTS = ["grumfokk", "blarghead", "snotwick"]


def text_of(rng, words, n, toxic=False):
    out = [rng.choice(words) for _ in range(n)]
    if toxic:
        for i in range(3, n, 9):
            out[i] = rng.choice(INSULTS)
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, toxic) of the documents."""
    rng = random.Random(11)
    out = []
    for i in range(240):
        lang, words = [("north", NORTH), ("south", SOUTH)][i % 2]
        toxic = i % 5 == 0
        out.append((i, text_of(rng, words, rng.randint(30, 80), toxic), lang, toxic))
    copied = out[7][1]
    out += [(300, copied, "south", False), (301, copied.upper(), None, False), (302, copied + " kaba", "south", False)]
    out += [(310, None, "north", False), (311, "", None, False), (312, " \n ", "south", False), (313, "123 -- 456", None, False)]
    out += [out[11], out[11], (None, out[13][1], "south", False), (None, None, None, False)]
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    prepare(spark)
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, lang, None if n % 11 == 0 else f"s{n % 3}", len(t or ""), *CLASHING) for n, (i, t, lang, _) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(toxic)) for i, _, _, toxic in dict.fromkeys(rows) if i is not None] + [(900, 0, 1), (901, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    found = out.collect()
    assert all(tuple(r)[5:] == CLASHING for r in found)
    return collections.Counter((r["doc_id"], r["text"]) for r in found)


def test_toxic_documents_go_and_all_others_stay(spark, docs, folder, rows):
    assert kept(pipeline.drop_toxic, spark, docs, folder) == collections.Counter((i, t) for i, t, _, toxic in rows if not toxic)


def test_texts_in_no_known_language_go(spark, docs, folder, rows):
    want = collections.Counter((i, t) for i, t, _, _ in rows if any(c.isalpha() for c in t or ""))
    assert kept(pipeline.drop_unknown_languages, spark, docs, folder) == want


def test_one_document_of_each_group_stays(spark, docs, folder, rows):
    # 300 to 302 copy 7.  Rows that share an id can't be told apart, nor can those without one.
    want = collections.Counter((i, t) for i, t, _, _ in rows if i not in (300, 301, 302))
    got = kept(pipeline.drop_near_duplicates, spark, docs, folder)
    blank = {(i, t) for i, t, _, _ in rows if not (t or "").strip()}
    assert {k: n for k, n in got.items() if k not in blank} == {k: n for k, n in want.items() if k not in blank}
    assert blank <= set(got)


def test_the_mix_takes_documents_up_to_three_times(spark, docs, folder, rows):
    given = collections.Counter((i, t) for i, t, _, _ in rows)
    got = kept(pipeline.mix_sources, spark, docs, folder)
    assert got and all(n <= 3 * given[k] for k, n in got.items())
    assert not any(not (t or "").strip() for _, t in got)


def pieces_by_document(pieces):
    out = collections.defaultdict(list)
    for p in pieces:
        out[p["doc_id"]].append(p)
    return out


def test_packed_pieces_hold_every_token_once(spark, folder, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _, _ in rows}
    times = collections.Counter(i for i, *_ in rows)
    packed = queries.packed_documents(spark, folder).collect()
    for i, pieces in pieces_by_document(packed).items():
        if i is None:
            continue
        assert sum(p["length"] for p in pieces) == times[i] * len(ids[i])
        for p in pieces:
            part = np.array(ids[i][p["start"]:p["start"] + p["length"]], "<u4")
            assert p["doc_tokens"] == len(ids[i]) and p["ids_crc32"] == zlib.crc32(part.tobytes())
    assert {p["doc_id"] for p in packed} == set(ids)


def test_predictions_for_held_out_documents(spark, folder, rows):
    def held(i, divisor, remainder):
        return i is not None and zlib.crc32(str(i).encode()) % divisor == remainder
    texts = {i: (t, lang, toxic) for i, t, lang, toxic in rows if i is not None}
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(rows) and all(r["held_out"] == held(r["doc_id"], 5, 0) and 0 <= r["score"] <= 1 for r in found)
    for r in found:
        if r["doc_id"] is not None:
            text, lang, _ = texts[r["doc_id"]]
            letters = any(c.isalpha() for c in text or "")
            assert r["lang_pred"] == ((lang or "south") if letters else "und")
    found = queries.document_toxicity(spark, folder).collect()
    assert len(found) == len(rows) and all(r["held_out"] == held(r["doc_id"], 4, 2) for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in found)
    assert all(r["predicted"] == texts[r["doc_id"]][2] for r in found if r["doc_id"] is not None)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_on_an_empty_table(spark, folder, name, stage):
    out = stage(spark, spark.createDataFrame([], SCHEMA), folder)
    assert out.count() == 0
    assert name == pipeline.STAGES[-1][0] or out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
