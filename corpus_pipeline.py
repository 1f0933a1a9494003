"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns it was given; the last returns the packed pieces.  ``run``
writes every stage's result to shared storage and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.llm import language_id, ngram_join, packing, source_mix, toxicity
from sentrix.llm.storage import prepare, stored
from sentrix.sources.tables import table_path

#: Documents that score at least this much are toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity scorer, trained on the labelled ones, finds clean."""
    prepare(spark)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").where("toxic is not null")
    network = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score(docs, network, keep=(F.struct(*docs.columns).alias("row"),))
    return scored.where(F.col("score") < TOXIC).select("row.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the identifier knows: texts without letters go,
    and those that no language codes in fewer bits than plain bytes."""
    prepare(spark)
    trees = language_id.fit(docs.select("doc_id", "text", "lang"))
    found = language_id.identify(docs, trees, keep=(F.struct(*docs.columns).alias("row"),))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") < 8)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.
    Documents without an id can't be told apart and all stay."""
    prepare(spark)
    groups = ngram_join.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").union(docs.where("doc_id is null")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, or up to three
    times; the document at which a source's share ends is taken whole."""
    prepare(spark)
    taken = (source_mix.mix(docs).groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
             .where("taken > 0").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (docs.join(taken, docs.doc_id.eqNullSafe(taken.doc_id)).drop(taken.doc_id)
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 4096 tokens, each beside its nearest neighbours."""
    prepare(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
