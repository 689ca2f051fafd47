"""Governed trip metrics: a registry of measures, metrics and dimensions.

Six metrics are defined over staged trips:

* ``total_trips``       - number of trips (a sum, so null on empty input);
* ``total_revenue``     - sum of ``total_amount``;
* ``total_fares``       - sum of ``fare_amount``;
* ``total_tip_amount``  - sum of ``tip_amount``;
* ``avg_fare``          - total_fares / total_trips;
* ``avg_tip_pct``       - total_tip_amount / total_fares (a fraction).

Ratios are divided after aggregation, and sums are taken in whole cents so a
metric does not depend on partitioning; a zero or null denominator gives null.
Seven dimensions group them: pickup day and month, payment type, pickup hour,
and the pickup zone's name, borough and nightlife tier.  Zone dimensions need
a join to the zone venue mart, which is added only when a request uses them.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripzone.functions.rounding import cents, not_in_cents
from tripzone.session import maybe_broadcast

METRICS = ("total_trips", "total_revenue", "total_fares", "total_tip_amount", "avg_fare", "avg_tip_pct")

# Summed measures: metric name -> staged column.
_SUMS = (("total_revenue", "total_amount"), ("total_fares", "fare_amount"), ("total_tip_amount", "tip_amount"))


@dataclass(frozen=True)
class Dimension:
    name: str
    expr: Callable[[], Column]
    kind: str  # 'date', 'int' or 'string'
    needs_zone: bool = False


DIMENSIONS = {
    d.name: d
    for d in (
        Dimension("metric_time__day", lambda: F.to_date("pickup_at"), "date"),
        Dimension("metric_time__month", lambda: F.trunc(F.to_date("pickup_at"), "month"), "date"),
        Dimension("trip__payment_type", lambda: F.col("payment_type").cast("bigint"), "int"),
        Dimension("trip__pickup_hour", lambda: F.hour("pickup_at"), "int"),
        Dimension("pickup_zone__zone_name", lambda: F.col("pickup_zone__zone_name"), "string", True),
        Dimension("pickup_zone__borough", lambda: F.col("pickup_zone__borough"), "string", True),
        Dimension("pickup_zone__nightlife_tier", lambda: F.col("pickup_zone__nightlife_tier"), "string", True),
    )
}

DIMENSION_TYPES = {"date": "date", "int": "bigint", "string": "string"}


def measure_inputs() -> list[Column]:
    """Per-row measure columns, computed once per trip before any grouping.

    For each summed measure: its value in cents (null when not representable),
    a flag for NaN or infinite values, and the raw value for that fallback.
    """
    cols = [F.lit(1).alias("_one")]
    for name, col in _SUMS:
        c = F.col(col)
        cols += [
            cents(c).alias(f"_{name}_ci"),
            not_in_cents(c).cast("int").alias(f"_{name}_bi"),
            c.alias(f"_{name}_fi"),
        ]
    return cols


def measure_aggregates() -> list[Column]:
    """Partial-aggregatable sums over ``measure_inputs``; ``metric_columns`` finishes them."""
    aggs = [F.sum("_one").cast("bigint").alias("_n")]
    for name, _ in _SUMS:
        aggs += [
            F.sum(f"_{name}_ci").alias(f"_{name}_c"),
            F.sum(f"_{name}_bi").alias(f"_{name}_bad"),
            F.sum(f"_{name}_fi").alias(f"_{name}_f"),
        ]
    return aggs


def metric_columns() -> dict[str, Column]:
    """The six metrics over the columns of ``measure_aggregates``."""
    out = {"total_trips": F.col("_n")}
    for name, _ in _SUMS:
        out[name] = F.when(F.col(f"_{name}_bad") > 0, F.col(f"_{name}_f")).otherwise(
            F.col(f"_{name}_c") / F.lit(100)
        )
    fare_bad = F.col("_total_fares_bad") > 0
    out["avg_fare"] = F.when(fare_bad, F.try_divide(F.col("_total_fares_f"), F.col("_n"))).otherwise(
        F.try_divide(F.col("_total_fares_c").cast("double"), (F.col("_n") * 100).cast("double"))
    )
    out["avg_tip_pct"] = F.when(
        fare_bad | (F.col("_total_tip_amount_bad") > 0),
        F.try_divide(F.col("_total_tip_amount_f"), F.col("_total_fares_f")),
    ).otherwise(
        F.try_divide(F.col("_total_tip_amount_c").cast("double"), F.col("_total_fares_c").cast("double"))
    )
    return out


def trips_with_zone_attributes(staged: DataFrame, tiers: DataFrame) -> DataFrame:
    """Staged trips with the pickup zone's name, borough and nightlife tier.

    A left join, so every trip is kept; trips without a mart row get nulls (not
    'low').  The tier is computed on the mart before joining.  The mart has
    one row per zone, so it is broadcast after a size check.
    """
    z = tiers.select(
        F.col("zone_id").alias("_zone_id"),
        F.col("zone_name").alias("pickup_zone__zone_name"),
        F.col("borough").alias("pickup_zone__borough"),
        F.col("nightlife_tier").alias("pickup_zone__nightlife_tier"),
    )
    return staged.join(maybe_broadcast(z), staged["pickup_zone_id"] == z["_zone_id"], "left").drop("_zone_id")


def metrics_by(trips: DataFrame, dims: list[str], metrics=METRICS) -> DataFrame:
    """The chosen metrics per group of the chosen dimensions (no ordering)."""
    rows = trips.select(*[DIMENSIONS[d].expr().alias(d) for d in dims], *measure_inputs())
    agg = rows.groupBy(*dims).agg(*measure_aggregates()) if dims else rows.agg(*measure_aggregates())
    mc = metric_columns()
    return agg.select(*dims, *[mc[m].alias(m) for m in metrics])


def simple_metrics(trips: DataFrame) -> DataFrame:
    """Grand totals of the four summed metrics."""
    return metrics_by(trips, [], METRICS[:4])


def ratio_metrics(trips: DataFrame) -> DataFrame:
    """Grand totals of mean fare and tip fraction, divided after aggregation."""
    return metrics_by(trips, [], ("avg_fare", "avg_tip_pct"))


def metrics_by_time(trips: DataFrame, grain: str = "day", metrics=METRICS) -> DataFrame:
    """Metrics per pickup day or month (``grain`` is 'day' or 'month')."""
    if grain not in ("day", "month"):
        raise ValueError(f"unknown time grain: {grain}")
    return metrics_by(trips, [f"metric_time__{grain}"], metrics)


def metrics_by_trip_dimension(trips: DataFrame, dims: list[str], metrics=METRICS) -> DataFrame:
    """Metrics per payment type and/or pickup hour."""
    bad = [d for d in dims if d not in DIMENSIONS or DIMENSIONS[d].needs_zone]
    if bad:
        raise ValueError(f"not a trip dimension: {', '.join(bad)}")
    return metrics_by(trips, dims, metrics)


def metrics_by_zone_dimension(trips: DataFrame, tiers: DataFrame, dims: list[str], metrics=METRICS) -> DataFrame:
    """Metrics per pickup zone name, borough and/or nightlife tier (left join, totals kept)."""
    bad = [d for d in dims if d not in DIMENSIONS]
    if bad:
        raise ValueError(f"unknown dimension: {', '.join(bad)}")
    return metrics_by(trips_with_zone_attributes(trips, tiers), dims, metrics)


def _split_names(text: str) -> list[str]:
    out = []
    for part in (text or "").split(","):
        name = part.strip()
        if name and name not in out:
            out.append(name)
    return out


def query_metrics(staged: DataFrame, tiers: DataFrame | None, metrics: str, group_by: str = "",
                  order_by: str = "", limit: int = 0) -> DataFrame:
    """Answer one metric request given as comma-separated names.

    Raises ``ValueError`` on unknown names or an order naming neither a
    requested metric nor a requested dimension.  Sorting puts nulls last and
    breaks ties by the group values ascending; ``limit=0`` means no limit.
    """
    ms, ds = _split_names(metrics), _split_names(group_by)
    bad = [m for m in ms if m not in METRICS] + [d for d in ds if d not in DIMENSIONS]
    if bad:
        raise ValueError(f"unknown metric or dimension: {', '.join(bad)}")
    order = (order_by or "").strip()
    desc = order.startswith("-")
    order = order[1:].strip() if desc else order
    if order and order not in ms and order not in ds:
        raise ValueError(f"order_by names neither a requested metric nor dimension: {order}")
    trips = staged
    if any(DIMENSIONS[d].needs_zone for d in ds):
        if tiers is None:
            raise ValueError("zone dimensions need the zone venue mart")
        trips = trips_with_zone_attributes(staged, tiers)
    out = metrics_by(trips, ds, ms)
    sort = []
    if order:
        sort.append(F.col(order).desc_nulls_last() if desc else F.col(order).asc_nulls_last())
    sort += [F.col(d).asc_nulls_last() for d in ds]
    if sort:
        out = out.orderBy(*sort)
    return out.limit(limit) if limit else out


# ---------------------------------------------------------------------------
# Batch answering of stored metric requests.


def _names(c: Column) -> Column:
    trimmed = F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda x: x != ""))


def _case(name: Column, values: dict[str, Column]) -> Column:
    out = None
    for k, v in values.items():
        out = F.when(name == k, v) if out is None else out.when(name == k, v)
    return out


def _sortable_int(v: Column) -> Column:
    """Text whose byte order equals the numeric order of a bigint."""
    return F.when(v >= 0, F.concat(F.lit("1"), F.lpad(v.cast("string"), 19, "0"))).otherwise(
        F.concat(F.lit("0"), F.lpad((v + F.lit(9223372036854775807)).cast("string"), 19, "0"))
    )


def _metric_value(name: Column) -> Column:
    """The value of the metric called ``name`` on this row, as double."""
    return _case(name, {m: F.col(m).cast("double") for m in METRICS})


def _dim_text(name: Column) -> Column:
    """A dimension's value as text, dates as YYYY-MM-DD."""
    vals = {}
    for d in DIMENSIONS.values():
        c = F.col(d.name)
        vals[d.name] = F.date_format(c, "yyyy-MM-dd") if d.kind == "date" else c.cast("string")
    return _case(name, vals)


def _dim_sort_key(name: Column) -> Column:
    vals = {}
    for d in DIMENSIONS.values():
        c = F.col(d.name)
        if d.kind == "date":
            vals[d.name] = F.date_format(c, "yyyy-MM-dd")
        elif d.kind == "int":
            vals[d.name] = _sortable_int(c.cast("bigint"))
        else:
            vals[d.name] = c
    return _case(name, vals)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Split, trim and validate stored requests (all in Spark)."""
    order_raw = F.regexp_replace(F.coalesce(F.col("order_by"), F.lit("")), r"^\s+|\s+$", "")
    desc = order_raw.startswith("-")
    order_name = F.regexp_replace(
        F.when(desc, F.substring(order_raw, 2, 1 << 20)).otherwise(order_raw), r"^\s+|\s+$", ""
    )
    known_m = F.array(*[F.lit(m) for m in METRICS])
    known_d = F.array(*[F.lit(d) for d in DIMENSIONS])
    p = requests.select(
        "request_id",
        *[c for c in ("pickup_from", "pickup_to") if c in requests.columns],
        _names(F.coalesce(F.col("metrics"), F.lit(""))).alias("m"),
        _names(F.coalesce(F.col("group_by"), F.lit(""))).alias("g"),
        desc.alias("desc"),
        order_name.alias("order_name"),
        (order_raw != "").alias("has_order"),
        F.coalesce(F.col("max_rows"), F.lit(0)).alias("max_rows"),
    )
    valid = (
        F.forall("m", lambda x: F.array_contains(known_m, x))
        & F.forall("g", lambda x: F.array_contains(known_d, x))
        & (
            ~F.col("has_order")
            | F.array_contains("m", F.col("order_name"))
            | F.array_contains("g", F.col("order_name"))
        )
    )
    return p.withColumns(
        {"valid": valid, "set_key": F.array_join(F.array_sort("g"), ",")}
    )


def measure_rollups() -> list[Column]:
    """Sums of already aggregated measure columns (all measures are additive)."""
    cols = ["_n"] + [f"_{name}_{part}" for name, _ in _SUMS for part in ("c", "bad", "f")]
    return [F.sum(c).alias(c) for c in cols]


def set_dimensions(set_keys: list[str]) -> list[str]:
    """Every dimension that one of the sets uses."""
    return sorted({d for k in set_keys for d in k.split(",") if d})


def finest_aggregate(trips: DataFrame, set_keys: list[str]) -> DataFrame:
    """The trips' measures per combination of every dimension that one of the sets uses.

    Its size is bounded by the dimensions' cardinalities, not by the number of
    trips, so rolling it up to many sets never touches the trip rows.
    """
    dims = set_dimensions(set_keys)
    return trips.select(*[DIMENSIONS[d].expr().alias(d) for d in dims], *measure_inputs()).groupBy(*dims).agg(*measure_aggregates())


def roll_up_sets(finest: DataFrame, set_keys: list[str], always: tuple[str, ...] = ()) -> DataFrame:
    """Measures per dimension set (``set_key``) and its groups, from sums at a finer grain.

    Columns in ``always`` group every set.  Without them, the set without
    dimensions has exactly one row, even if there is nothing to sum.
    """
    parts = []
    if "" in set_keys:
        parts.append(finest.groupBy(*always).agg(*measure_rollups()).withColumn("set_key", F.lit("")))
    dims = set_dimensions(set_keys)
    if dims:
        sets = {k: k.split(",") for k in set_keys if k}
        rolled = finest.groupingSets([[F.col(c) for c in (*always, *s)] for s in sets.values()], *always, *dims).agg(
            *measure_rollups(), F.grouping_id().alias("_gid"))
        ids = {k: sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in s) for k, s in sets.items()}
        parts.append(rolled.withColumn("set_key", F.coalesce(*[F.when(F.col("_gid") == g, F.lit(k)) for k, g in ids.items()])).drop("_gid"))
    columns = [*always, "set_key", *[c for c in finest.columns if c.startswith("_") and c not in always]]
    full = [p.select(*columns, *[(F.col(d.name) if d.name in p.columns else F.lit(None)).cast(DIMENSION_TYPES[d.kind]).alias(d.name)
                                 for d in DIMENSIONS.values()]) for p in parts]
    return functools.reduce(DataFrame.unionByName, full)


def requested_sets(parsed: DataFrame) -> tuple[int, list[str], list[str]]:
    """Number of requests, and the distinct dimension sets without and with zone dimensions (at most 2^7 in all)."""
    summary = parsed.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("valid"), F.col("set_key"))).alias("keys")).first()
    zoned = [k for k in summary["keys"] if any(DIMENSIONS[d].needs_zone for d in k.split(",") if d)]
    return summary["n"], [k for k in summary["keys"] if k not in zoned], zoned


def answer_metric_requests(requests: DataFrame, staged: DataFrame, tiers: Callable[[], DataFrame]) -> DataFrame:
    """Answer a table of metric requests; one output row per result row.

    Requests are parsed and validated in Spark, and only the distinct dimension
    sets reach the driver.  Each family of sets comes from one pass over the
    trips; ``tiers`` is called, and joined, only for sets with zone dimensions.
    """
    parsed = parse_requests(requests)
    n, plain, zoned = requested_sets(parsed)
    parts = []
    if plain:
        parts.append(roll_up_sets(finest_aggregate(staged, plain), plain))
    if zoned:
        parts.append(roll_up_sets(finest_aggregate(trips_with_zone_attributes(staged, tiers()), zoned), zoned))
    return ranked_answers(parsed, n, parts, ["set_key"])


def ranked_answers(parsed: DataFrame, n: int, parts: list[DataFrame], on: list[str]) -> DataFrame:
    """Each request's rows out of the measures that ``parts`` hold for its set; ``on`` names what they share.

    Rows are ordered per request (nulls last, ties by group values) and cut to
    ``max_rows``.  An invalid request gives one 'error' row.
    """
    errors = parsed.where(~F.col("valid")).select(
        "request_id",
        F.lit("error").alias("status"),
        F.lit(1).cast("int").alias("row_number"),
        F.lit(None).cast("map<string,string>").alias("dimensions"),
        F.lit(None).cast("map<string,double>").alias("metrics"),
    )
    if not parts:
        return errors
    mc = metric_columns()
    agg = functools.reduce(DataFrame.unionByName, parts).select(*on, *DIMENSIONS, *[mc[m].alias(m) for m in METRICS])
    joined = agg.join(maybe_broadcast(parsed.where("valid"), 10_000, known_rows=n), on)
    key_num = _metric_value(F.col("order_name"))
    key_txt = F.when(F.array_contains("g", F.col("order_name")), _dim_sort_key(F.col("order_name")))
    desc = F.col("desc")
    ties = [F.get(F.transform("g", _dim_sort_key), i).asc_nulls_last() for i in range(len(DIMENSIONS))]
    w = Window.partitionBy("request_id").orderBy(
        F.when(desc, F.lit(None)).otherwise(key_num).asc_nulls_last(),
        F.when(desc, key_num).desc_nulls_last(),
        F.when(desc, F.lit(None)).otherwise(key_txt).asc_nulls_last(),
        F.when(desc, key_txt).desc_nulls_last(),
        *ties,
    )
    ranked = joined.withColumn("row_number", F.row_number().over(w)).where(
        (F.col("max_rows") <= 0) | (F.col("row_number") <= F.col("max_rows"))
    )
    return ranked.select(
        "request_id",
        F.lit("ok").alias("status"),
        F.col("row_number").cast("int").alias("row_number"),
        F.map_from_arrays(F.col("g"), F.transform("g", _dim_text)).alias("dimensions"),
        F.map_from_arrays(F.col("m"), F.transform("m", _metric_value)).alias("metrics"),
    ).unionByName(errors)
