"""Pieces of a word tokenizer, looked up once per distinct white-space-free word.

The tokenizer in ``word_bpe_49k.json`` never joins text across white space, so
a text's ids are those of its words one after the other.  A task keeps the ids
of the words it has met; a new word goes through the library's own model.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sentrix.llm.text import span_keys, string_buffers

#: Words whose pieces a task remembers; beyond, new words are encoded each time.
REMEMBERED = 250_000
#: Strings that a table holds; beyond, it starts anew with those at hand.
HELD = 1_000_000
#: Cuts of words that the library's model gets at once.
CUTS_AT_ONCE = 5_000

#: Where the tokenizer file cuts a word before merging.
_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Python's split() cuts at these, the tokenizer doesn't.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Below this character, texts are in composed form already and case mapping is per character.
_SIMPLE_BELOW = "ɐ"
#: The exception: in lower case it is an i and a combining dot, where the tokenizer cuts.
_DOTTED = "İ"
#: Words with these go to the library as they are: other scripts, special tokens, characters that don't print.
_SPECIAL = rf"[{_SIMPLE_BELOW}-\x{{10ffff}}{_DOTTED}\x00-\x1f\x7f-\xa0\xad]|<\|"


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Pieces:
    """Ids of the pieces of words and texts as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.cut = regex.compile(_CUTS).findall
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def whole(self, text: str) -> bytes:
        """Ids of any text by the library alone."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, part: str) -> bytes:
        """Ids of one cut of a word, in lower case."""
        own = self.parts.get(part)
        if own is None:
            letters = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            own = b"".join([self.packed[x.id] for x in self.merge(letters)])
            if len(self.parts) < REMEMBERED:
                self.parts[part] = own
        return own

    def encode(self, word: str) -> bytes:
        """Ids of a word not met before."""
        if not word.isascii() and (max(word) >= _SIMPLE_BELOW or _DOTTED in word):
            return self.whole(word)
        if word.isalpha():
            return self.part(word.lower())
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.part(word[:-1].lower()) + self.part(word[-1])
        if "<|" in word or not word.isprintable():
            return self.whole(word)
        return b"".join(map(self.part, self.cut(word.lower())))


def _gather(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the runs of ``ids`` one after the other, where each of them ends)."""
    after = np.cumsum(sizes, dtype=np.int64)
    return ids[np.repeat(first - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)], after


class _Table:
    """string -> token ids, for many strings at a time; ``encode`` gives (ids, sizes) of those not met before."""

    def __init__(self, encode, kind: str):
        self.encode, self.kind = encode, kind
        self._clear()

    def _clear(self) -> None:
        self.keys, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def find(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, sizes): where in ``ids`` those of distinct strings lie."""
        data, offsets = string_buffers(strings)
        keys = span_keys(data, offsets[:-1], offsets[1:], fold=False)
        order = np.argsort(keys)
        keys = keys[order]
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            if len(self.keys) and len(self.keys) + new.sum() > HELD:
                self._clear()
                return self.find(strings)
            ids, sizes = self.encode(strings.take(pa.array(order[new])))
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.ids = np.concatenate((self.ids, ids))
            at += np.cumsum(new) - new
        places = np.empty_like(at)
        places[order] = at
        return self.first[places], self.sizes[places]


class WordIds:
    """Token ids of whole columns of texts.

    Distinct words are looked up in one table and the cuts of new words in
    another; only new cuts go through the library's model, many at a time.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = Tokenizer.from_file(tokenizer_file)  # for cuts, which are in lower case already
        self.model.normalizer, self.model.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self.cut = regex.compile(_CUTS + r"|\n").findall
        self.letters = {b: x for b, x in _byte_letters().items() if b != 32}
        size = self.tokenizer.get_vocab_size()
        kind = "<u2" if size <= 1 << 16 else "<u4"
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.words, self.cuts = _Table(self._encode_words, kind), _Table(self._encode_cuts, kind)

    def _encode_cuts(self, cuts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cuts = cuts.to_pylist()
        texts = [" ".join(cuts[i:i + CUTS_AT_ONCE]).encode().decode("latin-1").translate(self.letters)
                 for i in range(0, len(cuts), CUTS_AT_ONCE)]
        ids = np.concatenate([np.array(x.ids, self.cuts.kind)
                              for x in self.model.encode_batch_fast(texts, add_special_tokens=False)])
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        special = pc.match_substring_regex(words, _SPECIAL)
        lines = "".join([w + "\n" for w in words.filter(pc.invert(special)).to_pylist()]).lower()
        cuts = pa.array(self.cut(lines), pa.string()).dictionary_encode()
        special = special.to_numpy(zero_copy_only=False)
        code, breaks = cuts.indices.to_numpy(), pc.equal(cuts.dictionary, "\n").to_numpy(zero_copy_only=False)
        first, length = np.zeros(len(breaks), np.int64), np.zeros(len(breaks), np.int64)
        if not breaks.all():
            first[~breaks], length[~breaks] = self.cuts.find(cuts.dictionary.filter(pa.array(~breaks)))
        ids, after = _gather(self.cuts.ids, first[code], length[code])
        sizes = np.zeros(len(words), np.int64)
        sizes[~special] = np.diff(after[breaks[code]], prepend=0)
        if special.any():
            at, others = np.cumsum(sizes), np.flatnonzero(special)
            whole = [np.array(self.tokenizer.encode(words[i].as_py(), add_special_tokens=False).ids, ids.dtype)
                     for i in others.tolist()]
            sizes[others] = lengths = [len(x) for x in whole]
            ids = np.insert(ids, np.repeat(at[others], lengths), np.concatenate(whole))
        return ids, sizes

    def of(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids bounds[i] to bounds[i + 1], the last of them ``end_id``; a null is empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        first, sizes = self.words.find(words.dictionary)
        stops = np.cumsum(pc.list_value_length(split).to_numpy())
        code = np.insert(words.indices.to_numpy(), stops, len(first))
        ids = np.append(self.words.ids, np.array([end_id], self.words.kind if end_id < 1 << 16 else "<u4"))
        ids, after = _gather(ids, np.append(first, len(ids) - 1)[code], np.append(sizes, 1)[code])
        return ids, np.concatenate(([0], after[stops + np.arange(len(stops))]))
