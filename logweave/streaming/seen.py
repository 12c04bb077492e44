"""Dropping redelivered records from a stream.

A log is read at least once, so copies of a record may arrive in any later micro-batch.
Which positions were seen is kept as ranges of offsets, so the state grows with the gaps
in a log and not with its records.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from logweave.sources.logs import IDENTITY

# Offsets whose ranges are kept together.  A busy partition is spread over as many
# groups as its new records span.
SLICE = 4096
SEEN_STATE = "firsts STRING, lasts STRING"


def add_offsets(firsts: np.ndarray, lasts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, separate ranges after adding offsets that none of them holds."""
    starts = np.sort(np.concatenate([firsts, offsets]))
    ends = np.sort(np.concatenate([lasts, offsets]))
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def _unseen(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Rows of one slice whose offset is new; remembers their offsets."""
    firsts, lasts = (
        (np.array(json.loads(text), dtype=np.int64) for text in state.get)
        if state.exists else (np.empty(0, dtype=np.int64),) * 2
    )
    for rows in chunks:
        rows = rows.drop_duplicates("offset")
        offsets = rows["offset"].to_numpy(dtype=np.int64)
        range_of = np.searchsorted(firsts, offsets, side="right") - 1
        new = range_of < 0
        new[~new] = offsets[~new] > lasts[range_of[~new]]
        if new.any():
            firsts, lasts = add_offsets(firsts, lasts, offsets[new])
            yield rows[new].drop(columns="_slice")
    state.update((json.dumps(firsts.tolist()), json.dumps(lasts.tolist())))


def first_deliveries(records: DataFrame) -> DataFrame:
    """A stream of records with each (topic, partition, offset) once.

    Copies are dropped in any order, across micro-batches and restarts.
    """
    # pandas has no times before 1677 or after 2262, so times pass it as microseconds.
    times = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    sliced = records.withColumns(
        {"_slice": F.floor(F.col("offset") / SLICE).cast("long"), **{name: F.unix_micros(name) for name in times}}
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in sliced.schema if f.name != "_slice"])
    unseen = sliced.groupBy("topic", "partition", "_slice").applyInPandasWithState(
        _unseen, schema, SEEN_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return unseen.withColumns({name: F.timestamp_micros(name) for name in times})
