"""Iterative graph computations over players: communities and kill rank.

Both are loops of joins and aggregations on distributed DataFrames; only
convergence scalars reach the driver. Each iteration's result is
checkpointed into the session's checkpoint folder, which cuts the lineage
so a lost executor recomputes one iteration, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.components import connected_components
from matchlake.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def roster_communities(players: DataFrame) -> DataFrame:
    """Connected components of players linked by sharing a match roster.

    Each match links its players to the one with the smallest id, so no player
    pairs are ever formed. A community is named by its smallest id.
    """
    roster = players.where(F.col("steamid") != schemas.NOBODY).select("demo_name", "steamid")
    hubs = roster.groupBy("demo_name").agg(F.min("steamid").alias("hub"))
    labels = connected_components(roster.join(hubs, "demo_name"), "steamid", "hub").select(
        F.col("node").alias("steamid"), F.col("component").alias("community"))
    labels = _cut(labels)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(sizes, "community").select("steamid", "community", "members")


def weighted_pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                      tol: float = 1e-9, max_iterations: int = 300) -> DataFrame:
    """Random-surfer rank with weighted edges ``src -> dst``; dangling mass spreads evenly.

    ``score(a) = (1-d)/N + d * (sum_v score(v) w(v,a)/W(v) + sum_dangling score/N)``,
    iterated from the uniform vector until the L1 change is below ``tol``.
    Each round is checkpointed (the new vector refers to the old one twice, so
    an uncut plan would double every round); one action per round yields both
    the change and the next dangling mass.
    """
    e = edges.select(F.col(src).alias("v"), F.col(dst).alias("a"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("v").agg(F.sum("w").alias("w_out"))
    probs = _cut(e.join(out_w, "v").select("v", "a", (F.col("w") / F.col("w_out")).alias("p")))
    vertices = e.select(F.col("v").alias("id")).union(e.select(F.col("a").alias("id"))).distinct()
    dangling = vertices.join(out_w.withColumnRenamed("v", "id"), "id", "left").select(
        "id", F.col("w_out").isNull().alias("dangling"))
    dangling = _cut(dangling)
    n = dangling.count()
    if n == 0:
        return dangling.select(F.col("id").alias("steamid"), F.lit(0.0).alias("score"))
    scores = _cut(dangling.select("id", "dangling", F.lit(1.0 / n).alias("score")))
    dm = scores.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        contrib = (probs.join(scores.select(F.col("id").alias("v"), "score"), "v")
                   .groupBy("a").agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dm / n
        nxt = scores.join(contrib.withColumnRenamed("a", "id"), "id", "left").select(
            "id", "dangling", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"))
        nxt = _cut(nxt)
        delta, dm = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_old"))),
                            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))).first()
        scores = nxt.drop("_old")
        if delta < tol:
            return scores.select(F.col("id").alias("steamid"), "score")
    raise RuntimeError(f"the rank still changes by {delta} after {max_iterations} rounds")
