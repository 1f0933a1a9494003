"""Vectorised access to the UTF-8 bytes of Arrow string columns.

Tasks receive texts as Arrow batches.  Their bytes already lie next to each
other in one buffer, so words are found and hashed with NumPy over the whole
buffer, without a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A text is processed together with its neighbours up to this many bytes.
SLICE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[int, np.ndarray] = {}


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple]:
    """Runs of whole texts of about ``size`` bytes: (first, last + 1, bytes, offsets)."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        at = offsets[first:last + 1]
        yield first, last, data[at[0]:at[-1]], at - at[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple:
    """(starts, ends, bounds): byte spans of all words; text i has words bounds[i] to bounds[i + 1].
    ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(gaps[data], out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash that deals spans to buckets; ``fold`` ignores the case of A-Z.
    Long and very regular spans may share one; ``span_keys`` tells them apart."""
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.add.accumulate(values, out=total[1:])
    part = (total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(part + (ends - starts).astype(np.uint64))


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit key of the bytes of each span, to tell spans apart; ``fold`` ignores the case of A-Z.

    Every eight bytes are scrambled together with their place in the span
    before they are added up, so spans built from the same pieces in another
    order, however regular, get keys of their own.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = _FOLD[data] if fold else data
    sizes = ends - starts
    pieces = np.maximum(1, (sizes + 7) // 8)
    first = np.cumsum(pieces) - pieces
    place = np.arange(pieces.sum()) - np.repeat(first, pieces)
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[np.repeat(starts, pieces) + 8 * place]
    eights &= _LOW_BYTES[np.minimum(8, np.repeat(sizes, pieces) - 8 * place)]
    parts = mix(eights + (place.astype(np.uint64) + np.uint64(1)) * _PLACE)
    return mix(np.add.reduceat(parts, first) + sizes.astype(np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words;
    a text of fewer words has its whole word sequence as the only run, a text
    without words none."""
    starts, ends, bounds = word_spans(data, offsets)
    words = span_keys(data, starts, ends)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * _SHINGLE[k % 5] * np.uint64(2 * (k // 5) + 1)
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            x = np.sort(runs[a:b - width + 1])
            out.append(x[np.concatenate(([True], x[1:] != x[:-1]))])
        elif b > a:
            tail = words[a:b]
            out.append(mix(np.add.reduce(tail * np.array(_SHINGLE[:b - a]), keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
