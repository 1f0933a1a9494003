"""Packing documents into training sequences next to documents on like topics.

Documents are weighed by BM25 with the document frequencies and the mean
length of all documents.  A tree that splits them by content deals them to
shards, so that like documents share a shard wherever they stood in the input.
Each shard has an inverted index over its token ids.  A window starts with a
document not yet used; the index returns its nearest unused neighbours under
all its terms, and these fill the window in order of score.  The document that
crosses the window's end is cut there, and its rest seeds the next window, so
windows are full.  What remains at the end of a shard is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.llm.pieces import WordIds
from sentrix.llm.storage import stored
from sentrix.llm.text import slices, string_buffers
from sentrix.llm.workers import per_worker

#: A shard holds at most so many tokens or documents, or a single document.
SHARD_TOKENS, SHARD_DOCS = 3_000_000, 8_000
#: Terms of more than one in so many documents of a shard have a full row there.
COMMON = 8
K1, B = 1.2, 0.75
#: Texts are tokenized together up to this many bytes.
TEXT_BYTES = 8 << 20
#: Numbers in a document's sketch; leaves of the content tree per shard; documents per leaf that the tree is fitted on.
SKETCH, LEAVES, FITTED = 64, 4, 16
#: The tree is fitted on all documents if there are no more than this.
FITTED_AT_LEAST = 10_000

_PIECES = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
           ("sequence_id", pa.int64()), ("offset", pa.int64())]


def count_terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, times) of each distinct term of each document, in this order."""
    terms = np.concatenate(docs)
    # Where document and term fit in 32 bits together, they sort in half the time.
    bits, kind = (16, np.uint32) if terms.dtype.itemsize == 2 and len(docs) <= 1 << 16 else (32, np.uint64)
    cells = terms.astype(kind)
    cells |= np.repeat(np.arange(len(docs), dtype=kind) << bits, [len(d) for d in docs])
    cells.sort()
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    times = np.diff(first, append=len(cells))
    cells = cells[first]
    return (cells >> bits).astype(np.int64), (cells & ((1 << bits) - 1)).astype(np.int64), times


class Weights:
    """BM25 weights of documents' terms, by the frequencies of all documents."""

    def __init__(self, size: int, frequencies: np.ndarray, mean_length: float):
        self.idf = np.log1p((size - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)
        self.mean_length = mean_length

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Weights:
        return cls(len(docs), np.bincount(count_terms(docs)[1]), sum(map(len, docs)) / len(docs))

    def terms(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, weight) of each distinct term of each document."""
        doc, term, tf = count_terms(docs)
        norm = K1 * (1 - B + B * np.array([len(d) for d in docs]) / self.mean_length)
        return doc, term, (self.idf[term] * tf * (K1 + 1) / (tf + norm[doc])).astype(np.float32)


class ShardIndex:
    """BM25 inverted index over the token ids of one shard."""

    def __init__(self, docs: list[np.ndarray], weights: Weights):
        self.size = len(docs)
        doc, term, weight = weights.terms(docs)
        self.terms = np.split(term, np.searchsorted(doc, np.arange(1, self.size)))
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        df = np.bincount(term)
        self.bounds = np.concatenate(([0], np.cumsum(df))).tolist()
        # Terms of many documents have a row with a weight for each document, which adds up faster than a list.
        common = np.flatnonzero(df > self.size / COMMON)
        self.row = np.full(len(df), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.size), np.float32)
        for row, t in zip(self.rows, common.tolist()):
            a, b = self.bounds[t], self.bounds[t + 1]
            row[self.docs[a:b]] = self.weights[a:b]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the shard for all terms of the seed."""
        terms = self.terms[seed]
        rows = self.row[terms]
        asked = np.zeros(len(self.rows), np.float32)
        asked[rows[rows >= 0]] = 1
        scores = asked @ self.rows
        if rare := [slice(self.bounds[t], self.bounds[t + 1]) for t in terms[rows < 0].tolist()]:
            scores += np.bincount(np.concatenate([self.docs[s] for s in rare]),
                                  np.concatenate([self.weights[s] for s in rare]), self.size).astype(np.float32)
        return scores

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first; of equals, the first."""
        scores = self.scores(seed)
        scores[used] = 0
        found = np.flatnonzero(scores)
        # Positive floats sort like their bits, so score and document fit in one number.
        order = np.sort(scores[found].view(np.uint32).astype(np.uint64) << 32 | (self.size - found).astype(np.uint64))
        return self.size - (order[::-1] & 0xFFFFFFFF).astype(np.int64)


def pack_shard(docs: list[np.ndarray], window: int,
               weights: Weights | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that cover every document once.

    Without ``weights``, the shard is taken for all documents."""
    index, used = ShardIndex(docs, weights or Weights.of(docs)), np.zeros(len(docs), bool)
    left = sum(map(len, docs))
    sequence = offset = next_seed = 0
    room = window if left >= window else 1 << (left.bit_length() - 1)
    queue: list[int] = []
    doc, start = -1, 0
    while left:
        if doc < 0:
            while queue and used[queue[-1]]:
                queue.pop()
            if queue:
                doc = queue.pop()
            else:
                while used[next_seed]:
                    next_seed += 1
                doc = next_seed
                if offset:  # a window whose seed has no more neighbours goes on with the next seed's
                    queue = index.neighbours(doc, used)[::-1].tolist()
            used[doc], start = True, 0
        if not offset:
            queue = index.neighbours(doc, used)[::-1].tolist()
        length = min(room - offset, len(docs[doc]) - start)
        if length:
            yield doc, start, length, sequence, offset
        start, offset, left = start + length, offset + length, left - length
        if start == len(docs[doc]):
            doc = -1
        if offset == room and left:
            sequence, offset = sequence + 1, 0
            room = window if left >= window else 1 << (left.bit_length() - 1)


class ContentTree:
    """Splits documents in halves by content, again and again; like documents end in the same leaf or near it."""

    def __init__(self, sketches: np.ndarray, depth: int):
        self.depth = depth
        self.directions = np.zeros((2 ** depth - 1, SKETCH), np.float32)
        self.middles = np.zeros(2 ** depth - 1, np.float32)
        parts = [sketches]
        for node in range(2 ** depth - 1):
            own, parts[node] = parts[node], None
            if len(own) > 1:
                _, axes = np.linalg.eigh(np.cov(own, rowvar=False))
                self.directions[node] = axes[:, -1]  # along which they differ most
            at = own @ self.directions[node]
            self.middles[node] = np.median(at) if len(own) else 0
            parts += [own[at <= self.middles[node]], own[at > self.middles[node]]]

    def leaves(self, sketches: np.ndarray) -> np.ndarray:
        node = np.zeros(len(sketches), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + ((sketches * self.directions[node]).sum(axis=1) > self.middles[node])
        return node - (2 ** self.depth - 1)


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Token ids of each document; they are stored in two bytes each where these suffice."""
    return [np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // n}")
            for ids, n in zip(batch.column("ids"), batch.column("doc_tokens").to_pylist())]


def _tokenize(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = per_worker(("word ids", tokenizer_file), lambda: WordIds(tokenizer_file))
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, _, _ in slices(*string_buffers(batch.column(1)), TEXT_BYTES):
                ids, bounds = words.of(batch.column(1).slice(first, last - first), end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.arange(row, row + last - first)),
                     pa.array(np.diff(bounds)),
                     pa.Array.from_buffers(pa.large_binary(), last - first,
                                           [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["doc_id", "row", "doc_tokens", "ids"])
                row += last - first
    return run


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            own = np.bincount(count_terms(_ids(batch))[1], minlength=len(total))
            own[:len(total)] += total
            total = own
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(total[term], pa.int64())], ["term", "n"])


def _sketches(batch: pa.RecordBatch, weights: Weights) -> np.ndarray:
    """Weighted terms of each document, projected on a few random directions and scaled to length 1."""
    directions = per_worker(("directions", len(weights.idf)), lambda: np.random.default_rng(0).standard_normal(
        (len(weights.idf), SKETCH), np.float32))
    doc, term, weight = weights.terms(_ids(batch))
    bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1)).tolist()
    out = np.array([weight[a:b] @ directions[term[a:b]] for a, b in zip(bounds[:-1], bounds[1:])])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _sketch(weights: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in _sketches(batch, weights)], pa.binary())],
                                             ["sketch"])
    return run


def _deal(weights: Weights, tree: ContentTree, first: np.ndarray, parts: np.ndarray, keep: list[str]):
    """Adds ``shard``: a leaf's documents are dealt in turn over its ``parts`` shards from ``first`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves(_sketches(batch, weights))
            shard = first[leaf] + batch.column("row").to_numpy() % parts[leaf]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(shard, pa.int64())], [*keep, "shard"])
    return run


def shards_of_leaves(sizes: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """leaf -> (first shard, number of shards), from its (tokens, documents).

    Leaves that follow each other share a shard while they fit; one that is
    too large for a shard is dealt over several."""
    out, shard, tokens, docs = {}, -1, SHARD_TOKENS, SHARD_DOCS
    for leaf, (own_tokens, own_docs) in sorted(sizes.items()):
        tokens, docs = tokens + own_tokens, docs + own_docs
        parts = 1
        if tokens > SHARD_TOKENS or docs > SHARD_DOCS:
            shard, tokens, docs = shard + 1, own_tokens, own_docs
            parts = max(-(-tokens // SHARD_TOKENS), -(-docs // SHARD_DOCS))
        out[leaf] = shard, parts
        if parts > 1:
            shard, tokens, docs = shard + parts - 1, SHARD_TOKENS, SHARD_DOCS
    return out


def _to_shards(docs: DataFrame) -> tuple[DataFrame, Weights]:
    """Tokenized documents with the ``shard`` that their content puts them in, and the weights of their terms."""
    size, tokens = docs.agg(F.count("*"), F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()
    shards = max(-(-tokens // SHARD_TOKENS), -(-size // SHARD_DOCS))
    counted = (docs.select("doc_tokens", "ids").mapInArrow(_frequencies, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    frequencies = np.zeros(max(counted["term"].to_pylist(), default=0) + 1, np.int64)
    frequencies[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = Weights(size, frequencies, tokens / max(1, size))
    if shards <= 1:
        return docs.withColumn("shard", F.lit(0).cast("long")), weights
    depth = (LEAVES * shards - 1).bit_length()
    share = max(FITTED_AT_LEAST, FITTED * 2 ** depth) / size
    sketches = (docs.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) <= int(1_000_000 * share))
                .select("doc_tokens", "ids").mapInArrow(_sketch(weights), "sketch binary").toArrow())
    tree = ContentTree(np.frombuffer(b"".join(sketches["sketch"].to_pylist()), np.float32).reshape(-1, SKETCH), depth)
    leaves = np.arange(2 ** depth)
    sizes = (docs.mapInArrow(_deal(weights, tree, leaves, np.ones_like(leaves), ["doc_tokens"]), "doc_tokens long, shard long")
             .groupBy("shard").agg(F.sum("doc_tokens"), F.count("*")).collect())
    first, parts = np.zeros_like(leaves), np.ones_like(leaves)
    for leaf, dealt in shards_of_leaves({leaf: (n_tokens, n_docs) for leaf, n_tokens, n_docs in sizes}).items():
        first[leaf], parts[leaf] = dealt
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_deal(weights, tree, first, parts, docs.columns),
                           f"doc_id {kind}, row long, doc_tokens long, ids binary, shard long"), weights


def _pack(weights: Weights, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, doc_ids, docs = -1, [], []

        def close():
            names = pa.concat_arrays(doc_ids)
            rows = [(doc, start, length, docs[doc][start:start + length].astype("<u4").tobytes(), len(docs[doc]),
                     (shard << 32) + sequence, offset)
                    for doc, start, length, sequence, offset in pack_shard(docs, window, weights)]
            for i in range(0, len(rows), 2000):
                part = rows[i:i + 2000]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array([r[0] for r in part])),
                     *[pa.array([r[k + 1] for r in part], t) for k, (_, t) in enumerate(_PIECES)]],
                    ["doc_id", *[n for n, _ in _PIECES]])

        for batch in batches:
            own, ids = batch.column("shard").to_numpy(), _ids(batch)
            starts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for a, b in zip(starts[:-1], starts[1:]):
                if a == b:
                    continue
                if own[a] != shard and docs:
                    yield from close()
                    doc_ids, docs = [], []
                shard = int(own[a])
                doc_ids.append(batch.column("doc_id").slice(a, b - a))
                docs += ids[a:b]
        if docs:
            yield from close()
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` tokens.

    A document is its token ids followed by ``end_id``; a null text is empty.
    One row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (the document's ids), ``sequence_id`` and ``offset`` (the
    piece's place there).  Every id lies in exactly one piece.  Repeated rows
    are packed each for itself; extra columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    tokenized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                       .mapInArrow(_tokenize(tokenizer_file, end_id),
                                   f"doc_id {kind}, row long, doc_tokens long, ids binary"), "packing-tokens")
    placed, weights = _to_shards(tokenized)
    return (placed.repartition("shard").sortWithinPartitions("shard", "row")
            .mapInArrow(_pack(weights, window),
                        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                        "offset long"))
