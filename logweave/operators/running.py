"""Order-dependent aggregates that stay parallel when one group is huge.

A plain window ``partitionBy(key).orderBy(offset)`` sends every row of a key to
one task.  Logs are skewed: one clearing account or one colour can hold a third
of all rows, so such a window would run on a single core and spill.  These
helpers compute the same answer in two levels instead:

1. rows are cut into (group, bucket) slices, where the bucket is a range of log
   positions, and each slice is scanned on its own (bounded size per task);
2. each slice's totals (one row per slice, far fewer than rows) are accumulated
   in bucket order to give the carry-in of every slice;
3. the carry-in is joined back to the slice rows on (group, bucket), which is the
   partitioning step 1 already produced, so no extra shuffle of the rows occurs.

Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_if_small
from logweave.session import checkpoint_root

# Positions per bucket: a slice of a hot group holds at most this many offsets
# of each source partition, whatever the skew.
BUCKET_WIDTH = 1 << 16
# Groups with more rows than this are cut into buckets; smaller groups stay one
# slice, so the carry table has about one row per group, not one per bucket.
# A session can set its own with ``spark.logweave.hotGroupRows``.
HOT_GROUP_ROWS = 1_000_000
HOT_GROUP_ROWS_CONF = "spark.logweave.hotGroupRows"
# Marker for "use the session's threshold".
CONFIGURED = -1


def hot_threshold(df: DataFrame, hot_rows: int | None) -> int | None:
    """The row count above which a group is sliced (None slices every group)."""
    if hot_rows != CONFIGURED:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(HOT_GROUP_ROWS)))

_B = "__bucket"


def reusable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    The two-level plans read their input twice (rows and slice totals); without
    this the whole upstream plan (scan, decoding, de-duplication shuffle) would
    run twice.  A reliable checkpoint also survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _sliced(df: DataFrame, by: Sequence[str], bucket: Column, hot_rows: int | None) -> DataFrame:
    """Add the slice column: ``bucket`` for hot groups, one slice (-1) for the
    rest.  The hot-group list has at most rows/hot_rows entries and is broadcast
    only after its size is checked."""
    hot_rows = hot_threshold(df, hot_rows)
    if hot_rows is None:
        return df.withColumn(_B, bucket)
    hot = (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > hot_rows)
        .select(*by, F.lit(True).alias("__hot"))
    )
    flagged = df.join(broadcast_if_small(hot), list(by), "left")
    return flagged.withColumn(_B, F.when(F.col("__hot"), bucket).otherwise(F.lit(-1).cast("bigint"))).drop("__hot")


def position_bucket(offset: Column | str = "offset", width: int = BUCKET_WIDTH) -> Column:
    """The bucket of a log position: consecutive ranges of ``width`` offsets."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(width)).cast("bigint")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    prior_maxes: Mapping[str, Column] | None = None,
    hot_rows: int | None = CONFIGURED,
    reuse: bool = True,
) -> DataFrame:
    """Add running aggregates per group in ``order``.

    ``sums`` and ``maxes`` cover every row of the group up to and including the
    current one; ``prior_maxes`` covers strictly earlier rows (null for the
    first).  ``bucket`` must not decrease along ``order`` within a group.
    Only groups above ``hot_rows`` rows are cut into buckets (all groups when
    ``hot_rows`` is None).  ``reuse`` checkpoints the input so it is computed once.
    """
    sums, maxes, prior_maxes = dict(sums or {}), dict(maxes or {}), dict(prior_maxes or {})
    specs = [("s", n, e) for n, e in sums.items()]
    specs += [("m", n, e) for n, e in maxes.items()]
    specs += [("p", n, e) for n, e in prior_maxes.items()]
    inputs = {f"__in_{i}": e for i, (_, _, e) in enumerate(specs)}
    staged = df.withColumns({"__bucket_of": bucket, **inputs})
    staged = reusable(staged) if reuse else staged
    base = _sliced(staged, by, F.col("__bucket_of"), hot_rows).drop("__bucket_of")

    slice_cols = [*by, _B]
    upto = Window.partitionBy(*slice_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*slice_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {}
    total_aggs = []
    for i, (kind, _, _) in enumerate(specs):
        src = F.col(f"__in_{i}")
        if kind == "s":
            local_cols[f"__loc_{i}"] = F.sum(src).over(upto)
            total_aggs.append(F.sum(src).alias(f"__tot_{i}"))
        elif kind == "m":
            local_cols[f"__loc_{i}"] = F.max(src).over(upto)
            total_aggs.append(F.max(src).alias(f"__tot_{i}"))
        else:
            local_cols[f"__loc_{i}"] = F.max(src).over(before)
            total_aggs.append(F.max(src).alias(f"__tot_{i}"))
    local = base.withColumns(local_cols)

    earlier_slices = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    totals = base.groupBy(*slice_cols).agg(*total_aggs)
    carry = totals.select(
        *slice_cols,
        *[
            (F.sum if kind == "s" else F.max)(F.col(f"__tot_{i}")).over(earlier_slices).alias(f"__carry_{i}")
            for i, (kind, _, _) in enumerate(specs)
        ],
    )
    joined = local.join(carry, on=slice_cols, how="inner")
    out = {}
    for i, (kind, name, _) in enumerate(specs):
        loc, car = F.col(f"__loc_{i}"), F.col(f"__carry_{i}")
        if kind == "s":
            out[name] = F.coalesce(car, F.lit(0)) + loc
        else:
            out[name] = F.greatest(car, loc)
    helper = [_B, *inputs, *local_cols, *[f"__carry_{i}" for i in range(len(specs))]]
    return joined.withColumns(out).drop(*helper)


def previous_value(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str = "previous",
    out_exists: str = "has_previous",
    hot_rows: int | None = CONFIGURED,
    reuse: bool = True,
) -> DataFrame:
    """Add the ``value`` of the previous row of the group in ``order`` (a skew-safe
    ``lag``).  ``out_exists`` tells a missing previous row from a previous null."""
    staged = df.withColumn("__bucket_of", bucket)
    staged = reusable(staged) if reuse else staged
    base = _sliced(staged, by, F.col("__bucket_of"), hot_rows).drop("__bucket_of")
    slice_cols = [*by, _B]
    in_slice = Window.partitionBy(*slice_cols).orderBy(*order)
    holder = F.struct(F.col(value).alias("v"))
    local = base.withColumns(
        {"__rn": F.row_number().over(in_slice), "__lag": F.lag(holder).over(in_slice)}
    )
    last = base.groupBy(*slice_cols).agg(
        F.max_by(holder, F.struct(*[F.col(c) for c in order])).alias("__last")
    )
    carry = last.select(
        *slice_cols, F.lag("__last").over(Window.partitionBy(*by).orderBy(_B)).alias("__carry")
    )
    joined = local.join(carry, on=slice_cols, how="inner")
    prev = F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col("__lag"))
    return joined.withColumns({out: prev.getField("v"), out_exists: prev.isNotNull()}).drop(
        _B, "__rn", "__lag", "__carry"
    )


def number_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "position",
    hot_rows: int | None = CONFIGURED,
) -> DataFrame:
    """Number rows 0, 1, 2, ... within each group in ``order`` (a skew-safe
    ``row_number() - 1``), e.g. to assign offsets within a target partition."""
    numbered = running_totals(df, by, order, bucket, sums={out: F.lit(1).cast("bigint")}, hot_rows=hot_rows)
    return numbered.withColumn(out, F.col(out) - 1)
