"""Token counts of documents without their token ids.

Each distinct pre-token (a run of characters without white space) is cut into
pieces once per worker; a document's count is the sum over its pre-token
frequencies times the pieces of each.  The join of pre-tokens with their piece
counts happens inside the task: as a shuffle it would move several times the
text itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.llm.pieces import _SEPARATORS, REMEMBERED, Pieces
from sentrix.llm.workers import per_worker


class _PieceCounts(dict):
    """pre-token -> number of pieces."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.pieces = Pieces(tokenizer_file)

    def __missing__(self, word: str) -> int:
        count = len(self.pieces.encode(word)) // 4
        if len(self) < REMEMBERED:
            self[word] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if any(x in text for x in _SEPARATORS):
            return len(self.pieces.whole(text)) // 4
        frequencies = Counter(text.split())
        return sum(map(int.__mul__, map(self.__getitem__, frequencies), frequencies.values()))


def _sentence_pieces(model_file: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text, num_threads=1)) if text else 0


def _count(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = per_worker(("piece counts", tokenizer_file), lambda: (
            _sentence_pieces(tokenizer_file) if tokenizer_file.endswith(".model") else _PieceCounts(tokenizer_file).of))
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            counts = pa.array([count(x.as_py()) for x in text], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*batch.schema.names[:-1], "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens) of every row.

    Counts are those of the library that reads ``tokenizer_file`` (a word
    tokenizer's .json, or a SentencePiece .model), without added special
    tokens.  A null text counts as empty; repeated rows are each counted;
    extra columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    return (rows.mapInArrow(_count(tokenizer_file), f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
