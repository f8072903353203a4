"""Ordered scans per key that stay parallel when one key is hot.

Replaying a request log needs, for every request, the state its key was in
just before it: the effect of the latest earlier request on the same key.  A
plain window partitioned by the key finds it, but sends all requests of a hot
key to one task.  So the arrival order of keys with more than ``HOT_ROWS`` rows
is cut into ranges (approximate quantiles of seq), and their scan runs in two levels:

1. a window per (key, range) finds the latest earlier effect inside the range;
2. a per-(key, range) summary, at most one row per range, carries the latest
   effect of all earlier ranges forward.

A hot key is thereby split into as many tasks as there are ranges.  Hot keys are
few whatever the data, as each has many rows, so their summary is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRANCHES = 64
HOT_ROWS = 100_000
BUCKETS = 1 << 16


def range_bounds(df: DataFrame, order_col: str = "seq", ranges: int = 64,
                 accuracy: int = 10000) -> list[int]:
    """Cut points splitting ``order_col`` into about ``ranges`` equal-count ranges.

    One aggregate pass with a mergeable quantile sketch; the result has at most
    ``ranges - 1`` numbers, whatever the size of the data.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(order_col, probs, accuracy).alias("b")).first()
    if row is None or row["b"] is None:
        return []
    return sorted({int(x) for x in row["b"]})


def range_of(col: Column, bounds: list[int]) -> Column:
    """Index of the range holding ``col``: range i is (bounds[i-1], bounds[i]].

    Up to ``BRANCHES`` bounds are a balanced tree of comparisons inside generated
    code.  With more, the tree finds a block of bounds and the rest is counted in
    that block, so the generated code doesn't grow with the number of ranges.
    """
    def build(marks: list[int], lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col <= F.lit(marks[mid]), build(marks, lo, mid)).otherwise(build(marks, mid + 1, hi))
    if len(bounds) <= BRANCHES:
        return build(bounds, 0, len(bounds))
    step = -(-len(bounds) // BRANCHES)
    ends = bounds[step - 1::step]
    before = build(ends, 0, len(ends)) * step
    block = F.slice(F.expr(f"array({','.join(f'{b}L' for b in bounds)})"), before + 1, F.lit(step))
    return before + F.size(F.filter(block, lambda b: b < col))


def _hot_keys(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more than ``HOT_ROWS`` rows, marked ``_hot``.

    Rows are first counted per bucket of keys, which moves little data.  Only the keys
    of buckets with that many rows are then counted one by one.
    """
    rows = keyed.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("_bucket"))
    full = rows.groupBy("_bucket").count().where(F.col("count") > HOT_ROWS).select("_bucket")
    return (rows.join(F.broadcast(full), "_bucket", "left_semi").groupBy(*keys).count()
            .where(F.col("count") > HOT_ROWS).select(*keys, F.lit(True).alias("_hot")))


def prefix_max_before(events: DataFrame, keys: list[str], values: dict[str, Column],
                      bounds: list[int], order_col: str = "seq") -> DataFrame:
    """Add one column per entry of ``values``: the largest value of that
    expression over earlier rows (by ``order_col``) with the same ``keys``.

    With ``values`` of the form ``when(<event>, seq)`` this is "the seq of the
    latest earlier event of that kind on this key", which is all a replay
    needs when an event's effect does not depend on the state it meets.
    Rows with a null key get nulls.  ``order_col`` must be unique per key.
    """
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    tmp = {out: f"_v_{out}" for out in values}
    keyed = events.where(has_key)
    keyed = (keyed.withColumns({tmp[out]: expr for out, expr in values.items()}).join(F.broadcast(_hot_keys(keyed, keys)), keys, "left")
             .withColumn("_rng", F.when(F.col("_hot"), range_of(F.col(order_col), bounds)).otherwise(0)))

    inside = Window.partitionBy(*keys, "_rng").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = keyed.drop("_hot").withColumns({f"_in_{out}": F.max(tmp[out]).over(inside) for out in values})

    # At most one summary row per hot key and range: the carry never holds a hot key's rows.
    summary = keyed.where("_hot").groupBy(*keys, "_rng").agg(*[F.max(tmp[o]).alias(f"_s_{o}") for o in values])
    carry = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_rng", *[F.max(f"_s_{o}").over(carry).alias(f"_c_{o}") for o in values])

    out = scanned.join(F.broadcast(summary), [*keys, "_rng"], "left")
    for o in values:
        out = out.withColumn(o, F.greatest(f"_in_{o}", f"_c_{o}"))
    drop = ["_rng", *tmp.values(), *[f"_in_{o}" for o in values], *[f"_c_{o}" for o in values]]
    out = out.drop(*drop)
    unkeyed = events.where(~has_key)
    for o in values:
        unkeyed = unkeyed.withColumn(o, F.lit(None).cast("long"))
    return out.unionByName(unkeyed)


def running_totals(events: DataFrame, keys: list[str], values: dict[str, Column],
                   bounds: list[int], order_col: str = "seq") -> DataFrame:
    """Add two columns per entry of ``values``: its sum over earlier rows with
    the same ``keys``, and as ``<name>_low`` the lowest that this sum has been
    so far, with 0 at the start.

    Each (key, range) is summarised by its sum and its lowest running sum.  Two
    such summaries combine into one, so a hot key is split over all ranges.
    Values may not be null, and ``order_col`` must be unique per key.
    """
    part = Window.partitionBy(*keys, "_rng").orderBy(order_col)
    carry = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    scanned = events.withColumn("_rng", range_of(F.col(order_col), bounds)).withColumns({f"_v_{o}": v for o, v in values.items()})
    scanned = scanned.withColumns({f"_in_{o}": F.coalesce(F.sum(f"_v_{o}").over(before), F.lit(0)) for o in values})

    sums = [F.sum(f"_v_{o}").alias(f"_s_{o}") for o in values]
    lows = [F.least(F.min(f"_in_{o}"), F.sum(f"_v_{o}")).alias(f"_m_{o}") for o in values]
    summary = scanned.groupBy(*keys, "_rng").agg(*sums, *lows)
    summary = summary.withColumns({f"_c_{o}": F.coalesce(F.sum(f"_s_{o}").over(carry), F.lit(0)) for o in values})
    summary = summary.select(*keys, "_rng", *[f"_c_{o}" for o in values], *[
        F.coalesce(F.min(F.col(f"_c_{o}") + F.col(f"_m_{o}")).over(carry), F.lit(0)).alias(f"_l_{o}") for o in values])

    up_to_here = part.rowsBetween(Window.unboundedPreceding, 0)
    out = scanned.withColumns({f"_n_{o}": F.min(f"_in_{o}").over(up_to_here) for o in values}).join(summary, [*keys, "_rng"])
    return out.withColumns({o: F.col(f"_c_{o}") + F.col(f"_in_{o}") for o in values}
                           | {f"{o}_low": F.least(F.col(f"_l_{o}"), F.col(f"_c_{o}") + F.col(f"_n_{o}")) for o in values}).drop(
        "_rng", *[f"_{kind}_{o}" for o in values for kind in ("v", "in", "n", "c", "l")])


def first_after(rows: DataFrame, events: DataFrame, key: str, at: str, bounds: list[int],
                kinds: dict[str, Column] | None = None) -> DataFrame:
    """Add ``ended_at`` to ``rows``: the ``seq`` of the first of ``events`` with
    the same ``key`` later than the row's ``at``, or null.

    With ``kinds``, a condition on events per name, one such column is added for each.
    Rows and events are scanned together from the end, so the work is linear
    however many of both a key has.
    """
    kinds = kinds or {"ended_at": F.lit(True)}
    back = -F.col("seq")
    both = (rows.withColumns({"_back": -F.col(at), "_is_row": F.lit(True)})
            .unionByName(events.select(key, back.alias("_back"), F.lit(False).alias("_is_row"),
                                       *[F.when(of, back).alias(f"_event_{kind}") for kind, of in kinds.items()]), allowMissingColumns=True))
    found = prefix_max_before(both, [key], {f"_next_{kind}": F.col(f"_event_{kind}") for kind in kinds}, [-b for b in reversed(bounds)], "_back")
    return (found.where("_is_row").withColumns({kind: -F.col(f"_next_{kind}") for kind in kinds})
            .drop("_back", "_is_row", *[f"_{part}_{kind}" for kind in kinds for part in ("event", "next")]))


def order_bounds(df: DataFrame, order_col: str = "seq") -> list[int]:
    """Range cut points for a replay scan, sized from the session's shuffle width."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return range_bounds(df, order_col, max(16, 2 * parts))
