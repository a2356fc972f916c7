"""User code on the slow path, batched through Arrow.

Built-in column expressions come first; these helpers are for logic they
cannot state.  Each runs vectorised over pandas batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised one-value-per-row function (``pandas_udf``)."""
    return pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Any number of output rows per input row, batch by batch (``mapInPandas``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def per_partition(df: DataFrame, setup: Callable[[], object],
                  fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over a partition's batches after one ``setup`` per partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for b in batches:
            yield fn(state, b)
    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, together: bool = False) -> DataFrame:
    """Call ``fn`` with all rows of a key and epoch-aligned window.

    Rows get ``window_start_ms``/``window_end_ms`` first, then every
    (key, window) group is handed to ``fn`` (``applyInPandas``).  Groups are as
    fine as the windows, so one key's rows spread over many tasks.

    With ``together``, ``fn`` gets many whole windows at once, ordered by key and
    window, and has to tell them apart.  That saves a call per window where most
    windows hold a few rows only.
    """
    start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    w = df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
    if not together:
        return w.groupBy(*keys, "window_start_ms", "window_end_ms").applyInPandas(fn, schema)
    group = [*keys, "window_start_ms"]
    return w.repartition(*group).sortWithinPartitions(*group).mapInPandas(_whole_groups(group, fn), schema)


def _whole_groups(group: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame]):
    """Call ``fn`` batch by batch, each time with the rows of all groups that are complete."""
    def like_last(rows: pd.DataFrame, last: pd.Series) -> pd.Series:
        return pd.concat([rows[c].isna() if pd.isna(last[c]) else rows[c] == last[c] for c in group], axis=1).all(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []  # the last group, which the next batch may continue
        for rows in batches:
            if not len(rows):
                continue
            last = rows.iloc[-1]
            done = len(rows) - int(like_last(rows, last).sum())
            if done or (waiting and not like_last(waiting[-1].tail(1), last).all()):
                yield fn(pd.concat([*waiting, rows.iloc[:done]], ignore_index=True))
                waiting = []
            waiting.append(rows.iloc[done:])
        if waiting:
            yield fn(pd.concat(waiting, ignore_index=True))
    return run
