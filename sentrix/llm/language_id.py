"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed them in its training texts.  A byte is coded
in its longest known context; where it is new there, an escape is coded and
the next shorter context tried, down to eight plain bits.  The statistics are
frozen after training, so a text's code length under a language is a sum over
its byte windows, and the language with the shortest code wins.  (Bytes that a
longer context has ruled out are not excluded from the shorter ones.)

Letters count in lower case (A-Z and the Latin-1 capitals).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.llm.text import SPACE, slices, string_buffers

#: Longest context, in bytes.
ORDER = 4
#: Training texts per language, about; the fit takes a hash sample of larger languages.
TEXTS_PER_LANGUAGE = 800
#: Language of texts without letters.
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[SPACE] = 32


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, itself and the ``ORDER`` bytes before it in its text as one number."""
    folded = _FOLD[data]
    if len(data) > 1:
        capitals = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        folded[1:][capitals] += 32
    window = folded.astype(np.int64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), 32, np.int64)
        earlier[back:] = folded[:-back] if back < len(data) else 0
        for k in range(back):
            at = starts + k
            earlier[at[at < len(data)]] = 32  # before a text, as after a space
        window |= earlier << (8 * back)
    return window


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, window, times) of the training texts."""
    held: dict[str, pd.Series] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            data, offsets = string_buffers(batch.column(1).filter(pa.array(langs == lang)))
            for _, _, part, at in slices(data, offsets):
                new = pd.Series(byte_windows(part, at)).value_counts()
                held[lang] = held[lang].add(new, fill_value=0) if lang in held else new
    for lang, counts in held.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts)), pa.array(counts.index.to_numpy(np.int64)),
             pa.array(counts.to_numpy(np.int64))], ["lang", "window", "times"])


@dataclass
class ContextTrees:
    """Frozen code lengths in bits, for all languages side by side.

    ``symbols[k]`` and ``contexts[k]`` are (sorted keys, bits by language) for
    contexts of k bytes: of a byte in its context (infinite if new there), and
    of an escape (0 where the language lacks the context)."""

    languages: list[str]
    symbols: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, counts: pd.DataFrame) -> "ContextTrees":
        languages = sorted(counts["lang"].unique())
        code = np.searchsorted(languages, counts["lang"].to_numpy(object)) if languages else np.zeros(0, np.int64)
        symbols, contexts = [], []
        for k in range(ORDER + 1):
            window = counts["window"].to_numpy(np.int64) & ((1 << 8 * (k + 1)) - 1)
            keys, cell = np.unique(window, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (cell, code), counts["times"].to_numpy(float))
            context, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((len(context), len(languages))), np.zeros((len(context), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                bits = -np.log2(seen / (total + kinds)[of])
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            symbols.append((keys, np.where(seen > 0, bits, np.inf).astype(np.float32)))
            contexts.append((context, escape.astype(np.float32)))
        return cls(languages, symbols, contexts)

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each window, by language."""
        def look(table, keys, absent):
            own, values = table
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            return np.where((own[at] == keys)[:, None], values[at], np.float32(absent))

        windows = np.sort(windows)
        total = np.zeros((len(windows), len(self.languages)), np.float32)
        open_ = np.ones(total.shape, bool)
        for k in range(ORDER, -1, -1):
            keys = windows & ((1 << 8 * (k + 1)) - 1)
            own = look(self.symbols[k], keys, np.inf)
            coded = np.isfinite(own)
            total += np.where(open_, np.where(coded, own, look(self.contexts[k], keys >> 8, 0)), 0)
            open_ &= ~coded
        return total + 8 * open_

    def text_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text, by language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets) > 0)
        if len(full):
            codes, windows = pd.factorize(byte_windows(data, offsets))
            order = np.argsort(windows)
            bits = np.empty((len(windows), len(self.languages)), np.float32)
            bits[order] = self.bits(windows)
            for i in range(len(self.languages)):
                out[full, i] = np.add.reduceat(bits[:, i][codes], offsets[full], dtype=float)
        return out


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, text_col: str = "text",
        lang_col: str = "lang") -> ContextTrees:
    """Context trees of every language in ``labelled``; rows without text or language are skipped.

    Of a language with more than ``texts_per_language`` texts about that many
    are drawn, by a hash of the row.  Windows are counted in Spark; the driver
    gets one row per distinct window of the sample.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    share = {r["lang"]: min(1.0, texts_per_language / r["n"]) for r in known.collect()}
    if not share:
        return ContextTrees([], [], [])
    drawn = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_003)) / 1_000_003
    shares = F.create_map(*[x for lang, s in share.items() for x in (F.lit(lang), F.lit(s))])
    counts = (rows.where(drawn < shares[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col))
              .mapInArrow(_count_windows, "lang string, window long, times long")
              .groupBy("lang", "window").agg(F.sum("times").alias("times")))
    return ContextTrees.of(counts.toPandas())


def _identify(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = ContextTrees(*model.value)
        names = np.array(trees.languages, object)
        for batch in batches:
            *kept, lettered, text = batch.columns
            data, offsets = string_buffers(text)
            best, score, rate = [], [], []
            for _, _, part, at in slices(data, offsets):
                bits = trees.text_bits(part, at)
                shortest = bits.min(axis=1)
                best.append(bits.argmin(axis=1))
                score.append(1 / np.exp2(np.maximum(shortest[:, None] - bits, -1000)).sum(axis=1))
                rate.append(shortest / np.maximum(1, np.diff(at)))
            known = np.array(lettered.to_pylist(), bool)
            best, score, rate = map(np.concatenate, (best, score, rate))
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.where(known, names[best], UNKNOWN)), pa.array(np.where(known, score, 0.0)),
                 pa.array(np.where(known, rate, 8.0))],
                [*batch.schema.names[:-2], "lang_pred", "score", "bits_per_byte"])
    return run


def identify(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text",
             keep: tuple = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep``, ``lang_pred``, ``score`` (the share of
    the language among all, from 0 to 1) and ``bits_per_byte`` (of its code) of every row.

    Only the text decides; a null text or one without letters is ``und`` with
    score 0, as is every text when nothing was learned.  Repeated rows are each
    scored; other columns are ignored.
    """
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, lettered.alias("_lettered"), F.col(text_col).alias("_text"))
    if not trees.languages:
        return rows.drop("_lettered", "_text").withColumns(
            {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(8.0)})
    model = docs.sparkSession.sparkContext.broadcast((trees.languages, trees.symbols, trees.contexts))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    return rows.mapInArrow(_identify(model), f"{kinds}, lang_pred string, score double, bits_per_byte double")
