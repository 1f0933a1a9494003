"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.llm import (centroid_clusters, decontamination, fingerprints, html_text, language_id, packing,
                         phrase_mining, source_mix, token_counts, toxicity, vector_search, warc)
from sentrix.llm.storage import prepare, scratch_path
from sentrix.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens beside its nearest neighbours."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer())


def _remainder(column: str, divisor: int):
    return F.crc32(F.col(column).cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    trees = language_id.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled three quarters that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    network = toxicity.fit(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return (toxicity.score(docs, network)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    return source_mix.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by exact integer inner product."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and deduplication."""
    path = warc.new_folder(scratch_path(spark, "warc"))
    warc.write(_table(spark, data_dir, "pages"), path)
    page_id, refers_to = (F.when(F.length(c) > 0, F.col(c)).cast("long") for c in ("record_id", "refers_to"))
    return warc.read(spark, path).select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                         refers_to.alias("refers_to"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-tree fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrase_mining.collocations(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten words of a benchmark item, and the items they come from."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster after three rounds around 16 centroids, with the distances within the clusters."""
    return centroid_clusters.cluster(_table(spark, data_dir, "embeddings"))
