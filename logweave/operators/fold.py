"""Folding each key's records in log order with a user-supplied step function.

The step is arbitrary Python, so the fold is sequential per key.  In batch the
rows are hash-partitioned by key and sorted by (key, order) in each task; the
fold then streams through Arrow batches carrying only the accumulator, so a hot
key is never held in memory whole.  In streaming the accumulator is the
per-key state of ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from logweave.operators.joins import broadcast_if_small
from logweave.operators.running import CONFIGURED, hot_threshold, position_bucket
from logweave.session import scratch_path

Step = Callable[[tuple, dict[str, Any]], tuple]
Combine = Callable[[tuple, tuple], tuple]


def _schema(fields: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    seed: tuple,
    step: Step,
    state_fields: Sequence[tuple[str, T.DataType]],
    combine: Combine | None = None,
) -> DataFrame:
    """Fold every key's rows in ``order`` from ``seed`` with ``step(acc, row)``;
    one output row per key: the key and the final accumulator fields.

    With ``combine(earlier, later)`` (associative, ``seed`` its identity) a batch
    fold is split: every slice of log positions of a hot key is folded in its
    own task and the slice results are combined in order, so no hot key's rows
    are folded in one task.  All other keys are folded whole.
    """
    names = [n for n, _ in state_fields]
    out_schema = _schema([(key, df.schema[key].dataType), *state_fields])

    if df.isStreaming:

        def per_key(k, chunks, state):
            rows = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
            acc = tuple(state.get) if state.exists else tuple(seed)
            for row in rows.to_dict("records"):
                acc = step(acc, row)
            state.update(acc)
            yield pd.DataFrame([[k[0], *acc]], columns=[key, *names])

        return df.groupBy(key).applyInPandasWithState(
            per_key, out_schema, _schema(state_fields), "update", GroupStateTimeout.NoTimeout
        )

    if combine is None:
        return _fold_runs(df, [key], order, seed, step, out_schema)

    # Finding hot keys and folding both read the rows, which may be costly to derive.
    path = scratch_path(df.sparkSession, "fold-rows")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    hot = broadcast_if_small(
        df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > hot_threshold(df, CONFIGURED)).select(key)
    )
    whole = _fold_runs(df.join(hot, key, "left_anti"), [key], order, seed, step, out_schema)
    sliced = df.join(hot, key, "left_semi").withColumn("__bucket", position_bucket(order[0]))
    slice_schema = _schema([(key, df.schema[key].dataType), ("__bucket", T.LongType()), *state_fields])
    slices = _fold_runs(sliced, [key, "__bucket"], order, seed, step, slice_schema)

    def join_slices(pdf: pd.DataFrame) -> pd.DataFrame:
        # One row per slice of one hot key: at most (positions / bucket width) rows.
        acc = tuple(seed)
        for row in pdf.sort_values("__bucket").itertuples(index=False):
            acc = combine(acc, tuple(getattr(row, n) for n in names))
        return pd.DataFrame([[pdf[key].iloc[0], *acc]], columns=[key, *names])

    return whole.unionByName(slices.groupBy(key).applyInPandas(join_slices, out_schema))


def _fold_runs(
    df: DataFrame, by: Sequence[str], order: Sequence[str], seed: tuple, step: Step, schema: T.StructType
) -> DataFrame:
    """One fold per group of ``by``: each task's rows are sorted and stream through it."""

    columns = df.columns

    def fold(batches):
        current, acc = None, None
        for pdf in batches:
            out = []
            for values in zip(*(pdf[c].tolist() for c in columns)):
                row = dict(zip(columns, values))
                # Missing keys may arrive as NaN, which differs from itself.
                group = tuple(None if row[c] != row[c] else row[c] for c in by)
                if group != current:
                    if current is not None:
                        out.append([*current, *acc])
                    current, acc = group, tuple(seed)
                acc = step(acc, row)
            if out:
                yield pd.DataFrame(out, columns=schema.names)
        if current is not None:
            yield pd.DataFrame([[*current, *acc]], columns=schema.names)

    return df.repartition(*map(F.col, by)).sortWithinPartitions(*by, *order).mapInPandas(fold, schema)


# Example fold over decoded transactions: count, balance and the highest
# running balance an account ever reached.
PEAK_STATE = [("count", T.LongType()), ("balance", T.LongType()), ("peak_balance", T.LongType())]
PEAK_SEED = (0, 0, 0)


def peak_step(acc: tuple, row: dict[str, Any]) -> tuple:
    count, balance, peak = acc
    balance = balance + int(row["amount"])
    return count + 1, balance, max(peak, balance)


def peak_combine(earlier: tuple, later: tuple) -> tuple:
    """Join the folds of two consecutive runs of transactions: the later run's
    peak is reached on top of the earlier run's balance."""
    c1, b1, p1 = earlier
    c2, b2, p2 = later
    return c1 + c2, b1 + b2, max(p1, b1 + p2)
