"""Following money through transfers: who could have received it, when, and from whom."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transfers(txns: DataFrame) -> DataFrame:
    """(txn_id, payer, payee, at) of each transfer between two parties, once."""
    out = F.col("txn_type") == "transfer_out"
    return (txns.where(F.col("txn_type").isin("transfer_out", "transfer_in") & F.col("counterparty_id").isNotNull())
            .dropDuplicates(["txn_id"])
            .select("txn_id", F.when(out, F.col("party_id")).otherwise(F.col("counterparty_id")).alias("payer"),
                    F.when(out, F.col("counterparty_id")).otherwise(F.col("party_id")).alias("payee"),
                    F.col("txn_ts").alias("at")))


def trace(sources: DataFrame, moves: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every party that money of ``sources`` (party_id, reached_at) could have
    reached through ``moves``, see :func:`transfers`.

    A transfer passes money on if it is strictly later than its payer was
    reached.  Rows: ``party_id``, the earliest ``reached_at``, the transfer
    (``txn_id``) and payer (``from_party_id``) that reached it then, and
    ``hops`` from a source; sources reached by no earlier transfer have nulls
    and 0.

    Each pass sends on only the parties reached earlier than known before.
    ``store(df, name)`` keeps intermediate tables in shared storage; only
    whether anything changed reaches the driver.
    """
    moves = store(moves, "moves")
    start = F.struct(F.col("reached_at").alias("at"), F.lit(None).cast("long").alias("txn_id"),
                     F.lit(None).cast("long").alias("payer"))
    reached = store(sources.groupBy("party_id").agg(F.min("reached_at").alias("reached_at"))
                    .select("party_id", start.alias("best"), F.lit(True).alias("changed")), "reached")
    while not (moved := reached.where("changed")).isEmpty():
        payers = moved.select(F.col("party_id").alias("payer"), F.col("best.at").alias("since"))
        found = (moves.join(payers, "payer").where(F.col("at") > F.col("since"))
                 .groupBy(F.col("payee").alias("party_id")).agg(F.min(F.struct("at", "txn_id", "payer")).alias("best")))
        # Nulls sort first, so a source stays one when a transfer reaches it at the same time.
        reached = store(
            reached.select("party_id", "best", F.col("best.at").alias("before"))
            .unionByName(found.withColumn("before", F.lit(None).cast("timestamp")))
            .groupBy("party_id").agg(F.min("best").alias("best"), F.max("before").alias("before"))
            .select("party_id", "best", (F.col("before").isNull() | (F.col("best.at") < F.col("before"))).alias("changed")),
            "reached")

    # Each party points to its payer; following pointers of pointers counts hops in few passes.
    trail = store(reached.select("party_id", F.col("best.payer").alias("back"),
                                 F.col("best.payer").isNotNull().cast("int").alias("hops")), "trail")
    while not trail.where("back is not null").isEmpty():
        beyond = trail.select(F.col("party_id").alias("back"), F.col("back").alias("further"), F.col("hops").alias("more"))
        trail = store(trail.join(beyond, "back", "left")
                      .select("party_id", F.col("further").alias("back"),
                              (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")), "trail")
    return reached.join(trail, "party_id").select(
        "party_id", F.col("best.at").alias("reached_at"), F.col("best.payer").alias("from_party_id"),
        F.col("best.txn_id").alias("txn_id"), "hops")
