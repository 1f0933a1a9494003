"""Collocations of a corpus, counted on a prefix-free parse of its texts.

Every text is cut at places that its own words choose: wherever the hash of
``max_words - 1`` words in a row is divisible by ``SPACING``, a chunk ends with
these words and the next begins with them.  Equal passages are cut alike, so
copies and repeated lines become entries of one dictionary of chunks, each with
the number of its occurrences.  Phrases are then counted once per distinct chunk,
times that number.  A phrase that lies wholly in the words shared by two chunks
belongs to the later one.

Phrases are counted from short to long, and a phrase is only counted where both
its parts without the last and without the first word are frequent.  Tasks know
the frequent parts from a table of ``FILTER_BITS`` bits.  It may let others pass,
which costs work but no accuracy: counts are exact and the minimum is applied to
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentrix.llm.storage import stored
from sentrix.llm.text import mix, slices, span_keys, string_buffers, word_spans

#: Mean number of words between two cuts.
SPACING = 16

#: Size of the table of frequent phrases that tasks hold (8 MB).
FILTER_BITS = 1 << 26

#: Parts in which the first phrases of a group are sought before they are merged.
RANKING_PARTS = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, at the place of its first word."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        out += words[k:k + len(out)] * _PLACES[k]
    return mix(out)


def _plain(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(text, offsets): the lower-cased words, each followed by a line break if
    a piece of text ends there and by a space otherwise."""
    sizes = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    source[-1] = ends[-1] - 1
    out = _LOWER[data[source]]
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[data])))
    split = np.concatenate((breaks[starts[1:]] > breaks[ends[:-1]], [True]))
    out[offsets[1:] - 1] = np.where(split, 0x0A, 0x20)
    return out.tobytes(), offsets


def _chunks(overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column("text"))
            for first, _, part, at in slices(data, offsets):
                starts, ends, bounds = word_spans(part, at, _GAPS)
                if not len(starts):
                    continue
                text, places = _plain(part, starts, ends)
                runs = _run_hashes(span_keys(part, starts, ends), overlap)
                cuts = np.flatnonzero(runs % np.uint64(SPACING) == 0)
                doc = np.searchsorted(bounds, cuts, "right") - 1
                # A cut needs all its words in one text, and words before it.
                inside = (cuts > bounds[doc]) & (cuts + overlap < bounds[doc + 1])
                begins = np.union1d(cuts[inside], bounds[:-1][np.diff(bounds) > 0])
                doc = np.searchsorted(bounds, begins, "right") - 1
                following = np.concatenate((begins[1:], bounds[-1:]))
                ends_text = following == bounds[doc + 1]
                last = np.where(ends_text, following, following + overlap)
                spans = zip(places[begins].tolist(), (places[last] - 1).tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("group").take(pa.array(doc + first)),
                     pa.array([text[a:b] for a, b in spans], pa.binary()).cast(pa.string()),
                     pa.array(following - begins, pa.int32())], ["group", "chunk", "owned"])
    return run


def parse(docs: DataFrame, group: Column, text_col: str = "text", overlap: int = 3) -> DataFrame:
    """The stored dictionary: (group, chunk, owned, copies) for each distinct
    chunk.  Its first ``owned`` words begin phrases that belong to it."""
    rows = docs.select(group.alias("group"), F.col(text_col).cast("string").alias("text"))
    chunks = rows.mapInArrow(_chunks(overlap), "group string, chunk string, owned int")
    return stored(chunks.groupBy("group", "chunk", "owned").agg(F.count("*").alias("copies")), "chunks")


def _joined(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.Table]:
    """Batches put together until they hold ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class _Words:
    """The words of a column of texts and the groups of these texts."""

    def __init__(self, texts: pa.ChunkedArray, groups: pa.ChunkedArray):
        self.data, offsets = string_buffers(texts)
        self.starts, self.ends, self.bounds = word_spans(self.data, offsets, _GAPS)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = span_keys(self.data, self.starts, self.ends)
        names, at = string_buffers(groups)
        self.groups = span_keys(names, at[:-1], at[1:], fold=False)

    def keys(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, and of their group."""
        runs = _run_hashes(self.hashes, n)
        return mix(runs + self.groups[self.row[:len(runs)]])

    def left(self) -> np.ndarray:
        """How many words of its piece follow from each word on, itself included."""
        breaks = np.concatenate(([0], np.cumsum(self.data == 0x0A)))
        split = np.ones(len(self.row), bool)
        split[:-1] = (breaks[self.starts[1:]] > breaks[self.ends[:-1]]) | (self.row[1:] != self.row[:-1])
        closes, at = np.flatnonzero(split), np.arange(len(split))
        return closes[np.searchsorted(closes, at)] - at + 1


def _count(n: int, frequent):
    """Occurrences of phrases of ``n`` words in a task's chunks; ``frequent`` holds the table of shorter ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _joined(batches):
            words = _Words(table.column("chunk"), table.column("group"))
            keys = words.keys(n)
            row = words.row[:len(keys)]
            place = np.arange(len(keys)) - words.bounds[row]
            keep = (place < table.column("owned").to_numpy()[row]) & (words.left()[:len(keys)] >= n)
            if frequent is not None:
                bit = words.keys(n - 1) % np.uint64(FILTER_BITS)
                known = frequent.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0
                keep &= known[:-1] & known[1:]
            at = np.flatnonzero(keep)
            _, one, which = np.unique(keys[at], return_index=True, return_inverse=True)
            total = np.zeros(len(one), np.int64)
            np.add.at(total, which, table.column("copies").to_numpy()[row[at]])
            at, text = at[one], words.data.tobytes()
            spans = zip(words.starts[at].tolist(), words.ends[at + n - 1].tolist())
            yield pa.RecordBatch.from_arrays(
                [table.column("group").combine_chunks().take(pa.array(row[at])),
                 pa.array([text[a:b] for a, b in spans], pa.binary()).cast(pa.string()), pa.array(total)],
                ["group", "phrase", "f"])
    return run


def _bits(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _joined(batches):
            words = _Words(table.column("phrase"), table.column("group"))
            bit = words.keys(n)[words.bounds[:-1]] % np.uint64(FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))],
                                             ["slot", "bits"])
    return run


def _bit_table(phrases: DataFrame, n: int) -> np.ndarray:
    """One bit for each phrase of ``n`` words, at the place its hash gives; its size is fixed."""
    slots = (phrases.select("group", "phrase").mapInArrow(_bits(n), "slot long, bits long").groupBy("slot")
             .agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS >> 6, np.uint64)
    out[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy().view(np.uint64)
    return out


def frequent_phrases(chunks: DataFrame, max_words: int = 4, minimum: int = 30) -> DataFrame:
    """(group, phrase, f, words): every phrase of 1 to ``max_words`` words with at
    least ``minimum`` occurrences in its group."""
    spark, found, shared = chunks.sparkSession, [], None
    for n in range(1, max_words + 1):
        counts = (chunks.select("group", "chunk", "owned", "copies")
                  .mapInArrow(_count(n, shared), "group string, phrase string, f long")
                  .groupBy("group", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= minimum))
        found.append(stored(counts.withColumn("words", F.lit(n)), "phrases"))
        if shared is not None:
            shared.destroy()
        if n < max_words:
            shared = spark.sparkContext.broadcast(_bit_table(found[-1], n))
    return reduce(DataFrame.union, found)


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """(group, phrase, a, words, l, r, score) of phrases of two or more words, at the cut with the lowest score."""
    part = phrases.select("group", F.col("phrase").alias("part"), "f")
    cuts = (phrases.where("words > 1").select("group", "phrase", F.col("f").alias("a"), "words",
                                              F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    both = (cuts.join(part.select("group", F.col("part").alias("first"), F.col("f").alias("l")), ["group", "first"])
            .join(part.select("group", F.col("part").alias("rest"), F.col("f").alias("r")), ["group", "rest"]))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    return (both.groupBy("group", "phrase", "a", "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("group", "phrase", "a", "words", "cut.l", "cut.r", "cut.score"))


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """(group, phrase, longer): the highest frequency of a longer phrase around each phrase of two or more words."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    return (phrases.where("words > 2").select("group", F.explode(inner).alias("phrase"), "f")
            .groupBy("group", "phrase").agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 4, minimum: int = 30, covered: int = 80,
                 group_col: str = "lang", text_col: str = "text", no_group: str = "und") -> DataFrame:
    """The ``top`` collocations of each group: ``group_col``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line breaks,
    and pieces into words at spaces and tabs.  ``a`` counts all occurrences of a
    phrase of 2 to ``max_words`` words within pieces of its group, overlapping
    ones included, and is at least ``minimum``.  ``l`` and ``r`` count its two
    parts at the cut with the lowest score, floor(2000000 * a / (l + r)); of
    equal ones, the first cut.  ``n`` counts all words of the group.  A phrase
    is dropped if a longer one around it has ``covered`` percent or more of its
    occurrences.  Order: higher score, higher ``a``, then phrase by bytes.

    Rows without group form the group ``no_group``.  Null and empty texts have no
    words, repeated rows all count, and an empty table gives an empty result.
    Other columns are ignored.
    """
    chunks = parse(docs, F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)), text_col, max_words - 1)
    phrases = frequent_phrases(chunks, max_words, minimum)
    sizes = chunks.groupBy("group").agg(F.sum(F.col("owned") * F.col("copies")).alias("n"))
    scored = _weakest_cuts(phrases).join(_inside_longer(phrases), ["group", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = (kept.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("group", "part").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)))
            .where(F.col("rank") <= top))
    return best.join(sizes, "group").select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase",
                                            "a", "l", "r", "n", "score")
