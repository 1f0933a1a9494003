"""Document fingerprints: hash trees over pieces, paragraphs and sections.

A text's lines are its paragraphs; each is cut into short pieces, the leaves.
A paragraph's node holds its leaf codes and a digest of its text.  A section
ends with a paragraph whose digest ends in 0 to 3, so an edit moves no section
border but those it touches.  The root digests the sections.  Equal roots mean
equal texts; below unequal roots, the sections and paragraphs that differ show
where the edits are.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters in a piece, in paragraphs of up to SHORT characters and in longer ones.
SHORT_PIECE, PIECE, SHORT = 8, 32, 64
#: Rows that are brought together to find each row's successor, and the most such groups.
GROUP_ROWS, MOST_GROUPS = 500, 100_000
_STEPS = 32


def leaves(text: Column) -> Column:
    """Leaf codes of each paragraph: 24-bit hashes of its pieces."""
    def cut(paragraph, size):
        return F.regexp_extract_all(paragraph, F.lit("(?s).{1,%d}" % size), F.lit(0))

    return F.transform(F.split(text, "\n"), lambda p: F.transform(
        F.when(F.char_length(p) <= SHORT, cut(p, SHORT_PIECE)).otherwise(cut(p, PIECE)),
        lambda piece: F.xxhash64(piece).bitwiseAND(0xFFFFFF)))


def fingerprint(text: Column, leaf_codes: Column) -> Column:
    """``root/section/section/...``; a section is its paragraphs' nodes, apart by spaces."""
    nodes = F.zip_with(F.split(text, "\n"), leaf_codes, lambda p, own: F.concat(
        F.array_join(F.transform(own, lambda x: F.lpad(F.hex(x), 6, "0")), ""), F.lit(":"), F.left(F.sha2(p, 256), F.lit(16))))
    return F.array_join(F.split(F.array_join(nodes, " "), "(?<=[0-3]) "), "/")


def with_root(sections: Column) -> Column:
    digests = F.transform(F.split(sections, "/"), lambda s: F.sha2(s, 256))
    return F.concat(F.left(F.sha2(F.array_join(digests, ""), 256), F.lit(32)), F.lit("/"), sections)


def likeness(a: Column, b: Column) -> Column:
    """Share of the leaf codes that two trees have in common, of the tree with more; from 0 to 1."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(most, F.lit(1)))


def _with_group(docs: DataFrame) -> tuple[DataFrame, int]:
    """Adds ``group``, which rises with ``key`` and holds about GROUP_ROWS rows each."""
    steps = [i / _STEPS for i in range(_STEPS + 1)]
    known = docs.agg(F.count("*").alias("n"), F.percentile_approx("key", steps, 10_000).alias("bounds")).first()
    bounds = known["bounds"] or [0] * (_STEPS + 1)
    parts = max(1, -(-min(MOST_GROUPS, -(-known["n"] // GROUP_ROWS)) // _STEPS))
    edges = F.array(*[F.lit(b).cast("double") for b in bounds])
    step = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds[1:-1]]), lambda b: b <= F.col("key")))
    low, high = F.element_at(edges, step + 1), F.element_at(edges, step + 2)
    part = F.floor((F.col("key").cast("double") - low) * parts / (high - low + 1))
    part = F.greatest(F.lit(0), F.least(F.lit(parts - 1), part))
    return docs.withColumn("group", (step * parts + part).cast("int")), parts * _STEPS


def with_next(docs: DataFrame, sort_by: tuple = ("key", "tie")) -> DataFrame:
    """Rows grouped by ranges of ``key``, each group with a copy of the row
    after it (``ghost``), so that a row's successor is always in its group.

    Of each group only the smallest key is gathered, at most MOST_GROUPS numbers.
    """
    grouped, _ = _with_group(docs)
    firsts = sorted((r["key"], r["group"]) for r in grouped.groupBy("group").agg(F.min("key").alias("key")).collect())
    ahead = [(key, firsts[i - 1][1]) for i, (key, _) in enumerate(firsts)]
    before = docs.sparkSession.createDataFrame(ahead, "key long, earlier int")
    own = F.struct(F.col("group"), F.lit(False).alias("ghost"))
    copy = F.struct(F.col("earlier").alias("group"), F.lit(True).alias("ghost"))
    places = F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (grouped.join(F.broadcast(before), "key", "left").withColumn("place", F.explode(places))
            .drop("group", "earlier").select("*", "place.group", "place.ghost").drop("place"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike they are.

    In the edited copy the second half (the last floor(n / 2) characters) gives
    way to the beginning of the next text by ascending id, as many characters
    or all it has; after the last row comes the first.  One row per input row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited copy and to the next text).  Null texts are empty; rows without id
    come last, and rows that repeat an id follow each other in the order of a
    hash of their text.  Extra columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("key"))
    dealt = with_next(rows).repartition("group")
    trees = (dealt.withColumn("leaves", leaves(F.col("text")))
             .withColumn("codes", F.array_distinct(F.flatten("leaves")))
             .withColumn("tie", F.xxhash64("text")))
    order = Window.partitionBy("group").orderBy("ghost", "key", "tie")
    trees = (trees.withColumn("next", F.lead(F.struct("text", "codes")).over(order)).where("not ghost")
             .withColumn("n_chars", F.char_length("text").cast("long")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    return (trees.withColumn("edited", edited).withColumn("edited_leaves", leaves(F.col("edited")))
            .withColumn("edited_codes", F.array_distinct(F.flatten("edited_leaves")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(F.col("text"), F.col("leaves")).alias("fingerprint"),
                    fingerprint(F.col("edited"), F.col("edited_leaves")).alias("edited_fingerprint"),
                    likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
                    likeness(F.col("codes"), F.col("next.codes")).alias("near_next"))
            .withColumn("fingerprint", with_root(F.col("fingerprint")))
            .withColumn("edited_fingerprint", with_root(F.col("edited_fingerprint"))))
