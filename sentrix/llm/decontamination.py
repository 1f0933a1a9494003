"""Finding test passages in a training corpus with a positional inverted index.

The index is cut into shards of whole documents.  A shard lists, for each of its
words, the positions at which the word stands.  A phrase is looked up from its
rarest word: each position of that word proposes a start, and the lists of the
other words, shifted by their place in the phrase, confirm or reject it, rarer
words first.  Frequent words are thus only asked about the few starts that are
left.  As a document lies in one shard, lookups need no shuffle, and a word that
fills a third of the corpus is spread over all shards.

Words are known by 64-bit hashes.  Test phrases go to the shards in blocks of at
most ``BLOCK`` phrases, one pass over the index for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.llm.storage import stored
from sentrix.llm.text import slices, span_keys, string_buffers, word_spans

#: Bytes between words: ASCII other than digits and letters.
GAPS = np.ones(256, bool)
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Phrases looked up in one pass over the index, and starts checked at once.
BLOCK, STARTS = 200_000, 1 << 18

#: Bytes of text in a shard, unless one document alone is longer.  Lists of small
#: shards are short-lived small objects for the JVM.
SHARD_BYTES = 1 << 18


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for first, last, part, at in slices(data, offsets, SHARD_BYTES):
            starts, ends, bounds = word_spans(part, at, GAPS)
            words = span_keys(part, starts, ends)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            docs = pa.StructArray.from_arrays([batch.column("id").slice(first, last - first),
                                               pa.array(np.diff(bounds), pa.int32())], ["id", "words"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), pa.array([terms.tobytes()]),
                 pa.array([counts.astype(np.uint32).tobytes()]), pa.array([order.astype(np.uint32).tobytes()])],
                ["docs", "terms", "counts", "positions"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all words of all documents, a row per shard.

    ``docs`` lists the shard's documents with their numbers of words; ``terms``
    holds its distinct words in ascending order of hash, ``counts`` how often
    each occurs, and ``positions`` the ascending word positions of the first
    term, then of the second, and so on.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shards = rows.mapInArrow(_shards, f"docs array<struct<id:{kind}, words:int>>, terms binary, counts binary, positions binary")
    return stored(shards.withColumn("shard", F.monotonically_increasing_id()), "positional-index")


def _windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column("text"))
            starts, ends, bounds = word_spans(data, offsets, GAPS)
            words = span_keys(data, starts, ends).view(np.int64)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                size = min(width, b - a)
                if size:
                    found = np.unique(np.lib.stride_tricks.sliding_window_view(words[a:b], size), axis=0)
                    for at in range(0, len(found), 4096):
                        part = found[at:at + 4096]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(batch.column("item").take(pa.array([i] * len(part)))),
                             pa.array(part.tolist(), pa.list_(pa.int64()))], ["item", "words"])
    return run


def phrases_of(items: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, words): the distinct runs of ``width`` words of every item, as word
    hashes.  An item of fewer words is one run; one without words has none."""
    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_windows(width), f"item {rows.schema['item'].dataType.simpleString()}, words array<long>")


def find_phrases(shard: tuple, phrases: np.ndarray, sizes: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start) of every match in a shard (terms, counts, positions, bounds).

    Row i of ``phrases`` holds sizes[i] word hashes.  A phrase matches at a start
    if each of its words stands at most ``slack`` positions from its place there.
    """
    terms, counts, positions, bounds = shard
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = len(positions)
    if not total:
        return empty
    used = np.arange(phrases.shape[1]) < sizes[:, None]
    term = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    live = np.flatnonzero(((terms[term] == phrases) | ~used).all(axis=1))
    if not len(live):
        return empty
    term, used, sizes = term[live], used[live], sizes[live]
    often = np.where(used, counts[term], total + 1)
    rarest_first = np.argsort(often, axis=1, kind="stable")
    # Positions behind the number of their term: one ascending list that answers for all terms.
    postings = np.repeat(np.arange(len(terms)) * total, counts) + positions
    begins = np.cumsum(counts) - counts
    anchor = rarest_first[:, 0]
    lists = term[np.arange(len(term)), anchor]
    groups = np.cumsum(counts[lists] * (2 * slack + 1)) // STARTS
    found = []
    for group in np.unique(groups):
        rows = np.flatnonzero(groups == group)
        n = counts[lists[rows]]
        phrase = np.repeat(rows, n)
        at = positions[np.arange(n.sum()) + np.repeat(begins[lists[rows]] - (np.cumsum(n) - n), n)]
        doc = np.searchsorted(bounds, at, "right") - 1
        start = at - anchor[phrase]
        if slack:
            shifts = np.arange(-slack, slack + 1)
            phrase, doc = np.repeat(phrase, len(shifts)), np.repeat(doc, len(shifts))
            start = (start[:, None] + shifts).ravel()
        low, high = bounds[doc], bounds[doc + 1]
        keep = (start >= low) & (start + sizes[phrase] <= high)
        for step in range(phrases.shape[1]):
            phrase, start, low, high = phrase[keep], start[keep], low[keep], high[keep]
            place = rarest_first[phrase, step]
            first = term[phrase, place] * total
            near = first + np.maximum(start + place - slack, low)
            hit = postings[np.minimum(np.searchsorted(postings, near), total - 1)]
            keep = (hit >= near) & (hit <= first + np.minimum(start + place + slack, high - 1)) | (step >= sizes[phrase])
        both = np.stack([live[phrase[keep]], start[keep]])
        found.append(np.unique(both, axis=1) if slack else both)
    return tuple(np.concatenate(found, axis=1))


def _lookup(block, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, sizes, items, names = block.value
        for batch in batches:
            for i in range(batch.num_rows):
                terms, counts, positions = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in
                                            (("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32)))
                lengths = batch.column("docs")[i].values.field("words").to_numpy()
                bounds = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                phrase, start = find_phrases((terms, counts.astype(np.int64), positions.astype(np.int64), bounds),
                                             phrases, sizes, slack)
                if not len(phrase):
                    continue
                # Runs of overlapping matches of an item in a document.
                doc, item, end = np.searchsorted(bounds, start, "right") - 1, items[phrase], start + sizes[phrase]
                order = np.lexsort((start, item, doc))
                doc, item, start, end = doc[order], item[order], start[order], end[order]
                new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])))
                opens = np.flatnonzero(new)
                closes = np.concatenate((opens[1:], [len(new)])) - 1
                doc, item = doc[opens], item[opens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("shard")[i].as_py()] * len(doc), pa.int64()), pa.array(doc, pa.int32()),
                     names.take(pa.array(item)), pa.array(start[opens] - bounds[doc], pa.int64()),
                     pa.array(end[closes] - bounds[doc], pa.int64())], ["shard", "doc", "item", "start", "end"])
    return run


def matches(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """(shard, doc, item, start, end): the word ranges of documents that phrases
    of an item match, overlapping matches of an item joined into one.

    ``slack`` 0 finds exact phrases, more finds passages in which each word
    stands at most so many positions from its place in the phrase.
    """
    spark = index.sparkSession
    phrases = stored(phrases, "phrases")
    blocks = -(-phrases.count() // BLOCK)
    # Blocks are dealt by hash, so they hold about half of BLOCK at most.
    number = F.pmod(F.xxhash64("item", "words"), F.lit(max(1, 2 * blocks if blocks > 1 else 1)))
    kind = phrases.schema["item"].dataType.simpleString()
    out = spark.createDataFrame([], f"shard long, doc int, item {kind}, start long, end long")
    for block in range(2 * blocks if blocks > 1 else blocks):
        rows = phrases.where(number == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        words = rows.column("words").combine_chunks()
        sizes = np.diff(words.offsets.to_numpy()).astype(np.int64)
        table = np.zeros((len(sizes), sizes.max()), np.uint64)
        table[np.arange(sizes.max()) < sizes[:, None]] = words.flatten().to_numpy().view(np.uint64)
        names = rows.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
        shared = spark.sparkContext.broadcast((table, sizes, names.indices.to_numpy(), names.dictionary))
        found = index.select("shard", "docs", "terms", "counts", "positions").mapInArrow(_lookup(shared, slack), out.schema)
        out = out.union(stored(found, "phrase-matches"))
        shared.destroy()
    return out


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 0, doc_id: str = "doc_id",
                  item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """How much of every document repeats passages of test items.

    Words are runs of letters, digits and non-ASCII characters, ignoring the
    case of A-Z.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage of ``width`` words, or inside a whole shorter item), ``n_items``,
    ``items`` (the ids found, as text, sorted) and ``contaminated``.

    Each row of ``docs`` gives one row, also if it repeats another or has no id.
    A null text has no words.  Items that share an id count as one; what an item
    without id covers is hit, but isn't listed.  Without documents or items
    nothing is hit.  Other columns are ignored.
    """
    index = build_index(docs, doc_id, text_col)
    reach = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda so_far, run: F.struct(
            F.greatest(so_far["end"], run["end"]).alias("end"),
            (so_far["hit"] + F.greatest(F.lit(0).cast("long"), run["end"] - F.greatest(so_far["end"], run["start"]))).alias("hit")),
        lambda x: x["hit"])
    hits = (matches(index, phrases_of(items, width, item_id, text_col), slack).groupBy("shard", "doc")
            .agg(reach.alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    every = index.select("shard", F.posexplode("docs").alias("doc", "row"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return (every.join(hits, ["shard", "doc"], "left")
            .select(F.col("row.id").alias(doc_id), F.col("row.words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                    F.size(found).cast("long").alias("n_items"), found.alias("items"), (n_hit > 0).alias("contaminated")))
