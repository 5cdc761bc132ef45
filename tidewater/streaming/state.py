"""Keyed state across micro-batches.

Algebraic state (running sums and counts) uses a plain streaming
``groupBy().agg()`` in update mode, which Spark keeps in its state store.
State that is a sequence (the last ``n`` values of a key) uses
``applyInPandasWithState``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.operators.aggregates import ratio_of_sums
from tidewater.session import ship_to_workers


def running_ratio(stream: DataFrame, key: str, num: str, den: str, name: str) -> DataFrame:
    """Running sum(num) / sum(den) per key; in update mode each micro-batch
    emits the new value of every key it touched."""
    return ratio_of_sums(stream, [key], num, den, name)


LAST_N_OUTPUT = "seq BIGINT, session STRING, avg DOUBLE, max BIGINT"
LAST_N_STATE = "values ARRAY<BIGINT>"


def last_n_stats(stream: DataFrame, key: str = "session", value: str = "value",
                 seq: str = "seq", n: int = 3) -> DataFrame:
    """Per key, the mean and maximum of its last ``n`` values, emitted for
    every value once ``n`` have arrived.

    The state is the last ``n - 1`` values of the key.  Inside a micro-batch
    a key's rows may come in several chunks and in any order; they are
    combined and ordered by ``seq`` (the batch's share of one key only).
    """
    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks)).sort_values("seq")
        window = list(state.get[0]) if state.exists else []
        out_seq, out_avg, out_max = [], [], []
        for s, v in zip(rows["seq"].tolist(), rows["value"].tolist()):
            window = (window + [int(v)])[-n:]
            if len(window) == n:
                out_seq.append(s)
                out_avg.append(sum(window) / n)
                out_max.append(max(window))
        state.update((window[-(n - 1):] if n > 1 else [],))
        yield pd.DataFrame({"seq": out_seq, "session": [keys[0]] * len(out_seq),
                            "avg": out_avg, "max": out_max})

    return (stream.select(F.col(seq).alias("seq"), F.col(key).alias("session"),
                          F.col(value).alias("value"))
            .groupBy("session")
            .applyInPandasWithState(step, LAST_N_OUTPUT, LAST_N_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def first_per_key(stream: DataFrame, key: str, seq: str) -> DataFrame:
    """Emit, once and for ever, the row with the smallest ``seq`` of each key.

    The state is one flag per key.  Within a micro-batch the key's rows are
    ordered by ``seq`` and the first is emitted if the key was never seen;
    later batches emit nothing for it.  Fed in ``seq`` order, the result is
    the smallest-``seq`` row per key, and a restart re-emits no key.
    """
    schema = stream.schema

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            for _ in chunks:
                pass
            yield pd.DataFrame(columns=schema.fieldNames())
            return
        # Only the smallest-seq row so far is kept while the chunks stream by.
        best = None
        for chunk in chunks:
            if chunk.empty:
                continue
            candidate = chunk.loc[[chunk[seq].idxmin()]]
            if best is None or candidate[seq].iloc[0] < best[seq].iloc[0]:
                best = candidate
        state.update((True,))
        yield best if best is not None else pd.DataFrame(columns=schema.fieldNames())

    return stream.groupBy(key).applyInPandasWithState(step, schema, "seen BOOLEAN", "append",
                                                      GroupStateTimeout.NoTimeout)


def keyed_state(stream: DataFrame, key: str, fn, state_schema: str, output_schema: str,
                mode: str = "update") -> DataFrame:
    """Fold a user function over each key's rows and state, giving zero or
    more rows per micro-batch (``fn(key, chunks, state)`` as for
    ``applyInPandasWithState``; no timeout)."""
    return stream.groupBy(key).applyInPandasWithState(fn, output_schema, state_schema, mode,
                                                      GroupStateTimeout.NoTimeout)


ship_to_workers(sys.modules[__name__])
