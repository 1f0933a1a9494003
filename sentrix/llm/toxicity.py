"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Each word enters with an
embedding of its own and the mean embedding of its character trigrams, so
unseen forms of known words count too.  A gated recurrent layer reads the
window in both directions, attention pools its states, and a document's score
is led by its most toxic window.  The network is trained here with NumPy on a
bounded sample of labelled texts; only labels of whole texts are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.llm.text import _FOLD, slices, span_hashes, string_buffers, word_spans

#: Words in a window, and from one window to the next.
WINDOW, STEP = 32, 16
#: Units per direction, and size of word and of trigram embeddings.
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 8, 12
#: Hash buckets of words and of trigrams.
WORDS, TRIGRAMS = 1 << 15, 1 << 13
#: Training sample: texts per label, and the longest text taken, in bytes.
TEXTS_PER_LABEL, LONGEST_TRAINING_TEXT = 2500, 2500
TRAINING_STEPS, TEXTS_PER_STEP = 600, 32

#: Bytes between words: everything in ASCII but letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _trigram_buckets(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the byte trigram around each position; outside its word a byte counts as 0."""
    folded = _FOLD[data].astype(np.uint32)
    left = np.where(at > starts, folded[np.maximum(at - 1, 0)], 0)
    right = np.where(at + 1 < ends, folded[np.minimum(at + 1, len(data) - 1)], 0)
    code = (left << np.uint32(16)) | (folded[at] << np.uint32(8)) | right
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAMS.bit_length() + 1)


class Words:
    """The distinct words of a run of texts, and the texts as rows of their numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.bounds = word_spans(data, offsets, GAPS)
        self.numbers, hashes = pd.factorize(span_hashes(data, starts, ends).view(np.int64))
        first = np.full(len(hashes), len(starts), np.int64)
        np.minimum.at(first, self.numbers, np.arange(len(starts)))
        starts, ends = starts[first], ends[first]
        self.buckets = (hashes.view(np.uint64) >> np.uint64(64 - WORDS.bit_length() + 1)).astype(np.int64)
        self.sizes = ends - starts
        self.first_gram = np.cumsum(self.sizes) - self.sizes
        at = np.arange(self.sizes.sum()) + np.repeat(starts - self.first_gram, self.sizes)
        self.grams = _trigram_buckets(data, at, np.repeat(starts, self.sizes), np.repeat(ends, self.sizes))

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers by window, first window of each text); -1 fills short windows."""
        size = (self.bounds[1:] - self.bounds[:-1])[texts]
        count = np.maximum(1, -(-(size - WINDOW) // STEP) + 1)
        first = np.cumsum(count) - count
        place = (np.arange(count.sum()) - np.repeat(first, count)) * STEP
        at = place[:, None] + np.arange(WINDOW)
        inside = at < np.repeat(size, count)[:, None]
        at = at + np.repeat(self.bounds[:-1][texts], count)[:, None]
        return np.where(inside, np.append(self.numbers, -1)[np.minimum(at, len(self.numbers))], -1), first


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each index."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        index = index[order]
        first = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
        out[index[first]] = np.add.reduceat(rows[order], first)
    return out


class Network:
    """Parameters by name, and the passes through them."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.p = weights

    @classmethod
    def fresh(cls, seed: int = 5) -> "Network":
        rng = np.random.Generator(np.random.PCG64(seed))

        def normal(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        return cls({"word": np.zeros((WORDS, WORD_SIZE), np.float32), "char": np.float32(0.1) * rng.standard_normal((TRIGRAMS, CHAR_SIZE), np.float32),
                    "input": normal(WORD_SIZE + CHAR_SIZE, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
                    "state": normal(2, HIDDEN, 3 * HIDDEN), "attention": normal(2 * HIDDEN, 1)[:, 0],
                    "output": normal(2 * HIDDEN, 1)[:, 0], "offset": np.zeros(1, np.float32)})

    def project(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Input of each distinct word, and what it adds to the gates (the last row: no word)."""
        chars = np.zeros((len(words.sizes), CHAR_SIZE), np.float32)
        for start in range(0, len(words.sizes), 20_000):
            stop = min(start + 20_000, len(words.sizes))
            a, b = words.first_gram[start], words.first_gram[stop - 1] + words.sizes[stop - 1]
            chars[start:stop] = np.add.reduceat(self.p["char"][words.grams[a:b]], words.first_gram[start:stop] - a)
        x = np.concatenate((self.p["word"][words.buckets], chars / np.sqrt(words.sizes)[:, None]), 1,
                           dtype=np.float32)
        return x, np.concatenate((x @ self.p["input"] + self.p["bias"], np.zeros((1, 6 * HIDDEN), np.float32)))

    def states(self, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions after each word: (windows, words, 2 * HIDDEN)."""
        h = np.zeros((2, len(windows), HIDDEN), np.float32)
        out = np.empty((len(windows), WINDOW, 2 * HIDDEN), np.float32)
        n = HIDDEN
        for t in range(WINDOW):
            now = np.stack((windows[:, t], windows[:, -1 - t]))
            x = np.stack((gates[now[0], :3 * n], gates[now[1], 3 * n:]))
            u = h @ self.p["state"]
            keep_reset = _sigmoid(x[..., :2 * n] + u[..., :2 * n])
            z, r = keep_reset[..., :n], keep_reset[..., n:]
            new = np.tanh(x[..., 2 * n:] + r * u[..., 2 * n:])
            there = (now >= 0)[..., None]
            if trace is not None:
                trace.append((h, z, r, new, u[..., 2 * n:], there))
            h = np.where(there, new + z * (h - new), h)
            out[:, t, :n], out[:, -1 - t, n:] = h[0], h[1]
        return out

    def pool(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(logit, pooled state, attention) of each window."""
        a = np.where(windows >= 0, states @ self.p["attention"], np.float32(-30))
        a = np.exp(a - a.max(1, keepdims=True))
        a /= a.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", a, states)
        return pooled @ self.p["output"] + self.p["offset"], pooled, a

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Toxicity of each text, from 0 to 1; 0 for texts without words."""
        words = Words(data, offsets)
        if not len(words.numbers):
            return np.zeros(len(offsets) - 1)
        _, gates = self.project(words)
        windows, first = words.windows(np.arange(len(offsets) - 1))
        logits = np.concatenate([self.pool(self.states(gates, w), w)[0] for w in
                                 (windows[i:i + 4096] for i in range(0, len(windows), 4096))])
        return np.where(np.diff(words.bounds) > 0, _sigmoid(_lead(logits, first)[0].astype(float)), 0.0)

    def gradients(self, words: Words, texts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the cross-entropy of some texts' labels."""
        p, n = self.p, HIDDEN
        x, gates = self.project(words)
        windows, first = words.windows(texts)
        trace: list = []
        states = self.states(gates, windows, trace)
        logits, pooled, a = self.pool(states, windows)
        lead, share = _lead(logits, first)
        count = np.diff(np.append(first, len(windows)))
        d_logit = (np.repeat((_sigmoid(lead) - labels) / len(texts), count) * share).astype(np.float32)
        g = {"output": pooled.T @ d_logit, "offset": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["output"]
        d_a = np.einsum("bh,bth->bt", d_pooled, states)
        d_a = a * (d_a - (a * d_a).sum(1, keepdims=True)) * (windows >= 0)
        g["attention"] = np.einsum("bt,bth->h", d_a, states)
        d_states = a[..., None] * d_pooled[:, None] + d_a[..., None] * p["attention"]
        d_steps, g["state"] = np.empty((2, WINDOW, len(windows), 3 * n), np.float32), np.zeros_like(p["state"])
        d_h = np.zeros((2, len(windows), n), np.float32)
        for t in reversed(range(WINDOW)):
            h, z, r, new, un, there = trace[t]
            d_h += np.stack((d_states[:, t, :n], d_states[:, -1 - t, n:]))
            d_new = d_h * (1 - z) * (1 - new * new) * there
            d_z = d_h * (h - new) * z * (1 - z) * there
            d_r = d_new * un * r * (1 - r)
            d_x = np.concatenate((d_z, d_r, d_new), 2)
            d_u = np.concatenate((d_z, d_r, d_new * r), 2)
            d_steps[0, t], d_steps[1, -1 - t] = d_x
            g["state"] += h.transpose(0, 2, 1) @ d_u
            d_h = np.where(there, d_h * z, d_h) + d_u @ p["state"].transpose(0, 2, 1)
        d_steps = np.concatenate((d_steps[0], d_steps[1]), 2).reshape(-1, 6 * n)
        d_gates = _sums(d_steps, windows.T.ravel() % len(gates), len(gates))[:-1]
        g["input"], g["bias"] = x.T @ d_gates, d_gates.sum(0)
        used = np.flatnonzero(d_gates.any(1))
        d_x = d_gates[used] @ p["input"].T
        g["word"] = _sums(d_x[:, :WORD_SIZE], words.buckets[used], WORDS)
        sizes = words.sizes[used]
        at = np.arange(sizes.sum()) + np.repeat(words.first_gram[used] - np.cumsum(sizes) + sizes, sizes)
        g["char"] = _sums(np.repeat(d_x[:, WORD_SIZE:] / np.sqrt(sizes)[:, None], sizes, 0), words.grams[at], TRIGRAMS)
        return g


def _lead(logits: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(logit of each text, share of its windows in it): a mean led by the highest windows."""
    count = np.diff(np.append(first, len(logits)))
    share = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), count))
    share /= np.repeat(np.add.reduceat(share, first), count)
    return np.add.reduceat(share * logits, first), share


def train(texts: list[str], labels: np.ndarray, toxic_share: float, steps: int = TRAINING_STEPS,
          rate: float = 0.01, seed: int = 5) -> Network:
    """A network fitted to labelled texts, half of each step's texts toxic.
    ``toxic_share`` is that of all texts; the output is set to it afterwards."""
    rng = np.random.Generator(np.random.PCG64(seed))
    network = Network.fresh(seed)
    sides = [np.flatnonzero(labels == k) for k in (0, 1)]
    first, second = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    queues: list[list] = [[], []]
    for step in range(1, steps + 1):
        chosen = []
        for side, queue in zip(sides, queues):
            while len(queue) < TEXTS_PER_STEP // 2:
                queue += rng.permutation(side).tolist()
            chosen += queue[:TEXTS_PER_STEP // 2]
            del queue[:TEXTS_PER_STEP // 2]
        raw = pa.array([texts[i] for i in chosen])
        gradients = network.gradients(Words(*string_buffers(raw)), np.arange(len(chosen)), labels[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            network.p[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
            if k in ("word", "char"):
                network.p[k] *= 1 - 0.02 * pace
    network.p["offset"] += np.float32(np.log(toxic_share / (1 - toxic_share)))
    return network


def fit(docs: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, text_col: str = "text",
        label_col: str = "toxic") -> Network | None:
    """Train on a bounded sample of the labelled rows of ``docs``: about
    ``texts_per_label`` texts of each label, of at most ``LONGEST_TRAINING_TEXT``
    bytes.  None if either label is missing."""
    rows = docs.where(F.col(label_col).isin(0, 1) & (F.octet_length(text_col) > 0))
    fitting = rows.where(F.octet_length(text_col) <= LONGEST_TRAINING_TEXT)
    known = {r[label_col]: r["n"] for r in fitting.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    if len(known) < 2:
        return None
    share = F.when(F.col(label_col) == 1, min(1.0, texts_per_label / known[1])).otherwise(
        min(1.0, texts_per_label / known[0]))
    drawn = F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_003)) / 1_000_003
    sample = (fitting.where(drawn < share).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("text"), "text", "label").limit(4 * texts_per_label).toPandas())
    if sample["label"].nunique() < 2:
        return None
    return train(sample["text"].tolist(), sample["label"].to_numpy(np.float32), known[1] / (known[0] + known[1]))


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights.value)
        for batch in batches:
            *kept, text = batch.columns
            data, offsets = string_buffers(text)
            scores = [network.score(part, at) for _, _, part, at in slices(data, offsets, 1 << 20)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             [*batch.schema.names[:-1], "score"])
    return run


def score(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text",
          keep: tuple = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``score`` (0 to 1, higher for toxic) of every row.

    Only the text decides.  Texts that are null or without words score 0, as
    does every text without a trained network.  Repeated rows are each scored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, F.col(text_col).alias("_text"))
    if network is None:
        return rows.drop("_text").withColumn("score", F.lit(0.0))
    weights = docs.sparkSession.sparkContext.broadcast(network.p)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_score(weights), f"{kinds}, score double")
