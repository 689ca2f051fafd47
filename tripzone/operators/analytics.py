"""Trip analytics: sketches per group and zone importance in the flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzone.session import cut_lineage


def approx_fare_quantiles_by_zone(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone.

    ``percentile_approx`` merges mergeable quantile summaries, so a zone holding
    a large share of the trips is summarized map-side and never gathered into
    one task.  Rank error is at most n / accuracy.
    """
    return staged.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "pickup_zone_id",
        "trips",
        F.get("_q", 0).alias("fare_p50"),
        F.get("_q", 1).alias("fare_p90"),
    )


def approx_distinct_routes_by_month(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per pickup month (HyperLogLog++)."""
    return staged.groupBy(F.trunc(F.to_date("pickup_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pickup_zone_id", "dropoff_zone_id"), rsd).alias("routes"),
    )


def zone_flow_rank(
    staged: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-14,
    max_iter: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Stationary importance of zones in the pickup -> dropoff trip graph.

    score(b) = (1-d)/N + d * (sum_a score(a) * w(a,b) / out(a) + dangling/N),
    where the dangling mass is the score of zones with no outgoing trips.

    Because dangling mass is spread uniformly, like the teleport term, the
    score vector is proportional to the fixed point of
    y(b) = (1-d)/N + d * sum_a y(a) * w(a,b) / out(a), in which dangling zones
    simply send nothing (Langville and Meyer, "Deeper inside PageRank").  So
    each step is one join of the current values to the aggregated edge list
    (one row per zone pair) and one aggregate by destination, with no global
    sum; the result is normalized once at the end.  Lineage is cut every
    ``check_every`` steps, when the L1 change is measured.  The values are
    joined by a shuffle rather than a broadcast: a broadcast would be one more
    job per step.  The graph has at most one node per zone id, so the
    iteration cost does not grow with the number of trips; only the single
    edge aggregation does.
    """
    trips = staged.where(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())
    edges = trips.groupBy(F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    edges = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("zone_id")).union(edges.select(F.col("dst").alias("zone_id"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    zeros = nodes.select("zone_id", F.lit(0.0).alias("v"))
    base = (1.0 - damping) / n
    y = nodes.select("zone_id", F.lit(1.0 / n).alias("y"))
    for it in range(1, max_iter + 1):
        contrib = edges.join(y, F.col("src") == F.col("zone_id")).select(
            F.col("dst").alias("zone_id"), (F.col("y") * F.col("p")).alias("v")
        )
        new = (
            contrib.unionByName(zeros)
            .groupBy("zone_id")
            .agg((F.lit(base) + F.lit(damping) * F.sum("v")).alias("y"))
        )
        if it % check_every == 0 or it == max_iter:
            new = cut_lineage(new)
            delta = (
                new.join(y.withColumnRenamed("y", "old"), "zone_id")
                .agg(F.sum(F.abs(F.col("y") - F.col("old"))).alias("d"))
                .first()["d"]
            )
            y = new
            if delta is not None and delta < tol:
                break
        else:
            y = new
    else:
        raise RuntimeError(f"flow rank has not converged to {tol} after {max_iter} steps; allow more")
    total = y.agg(F.sum("y").alias("t")).first()["t"]
    return y.select("zone_id", (F.col("y") / F.lit(total)).alias("score"))
