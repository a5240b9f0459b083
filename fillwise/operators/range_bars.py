"""Range bars of a contract, built by many tasks.

A bar closes at the first tick that is a given range away from its open, and the next opens
there.  So bars seem to need all earlier ticks, but within a day only the open price with which
the day begins matters, and that price can only be left at a tick that sets a new high or low
of the day.  Each day therefore notes, for each such tick, how many bars close after it and the
price at which the last of them leaves off.  These notes are followed from day to day, and then
all days are cut into bars at once.  Ticks are always rows, so a task holds those of one day of a
contract and one batch, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions.ticks import TICK_ORDER, clean_ticks

#: Times are microseconds and days are counted from 1970, as arrays of numbers move fast.
NOTE = "con_id bigint, day int, range_size double, leaves array<double>, closed array<int>, last array<double>"
ENTRY = "con_id bigint, day int, open double, bar_no bigint"
PART = "con_id bigint, bar_no bigint, start_ts bigint, end_ts bigint, open double, high double, low double, close double, volume bigint"


def _next_closing(price: np.ndarray, first: int, opened: float, size: float) -> int | None:
    """The first tick from ``first`` on at which a bar opened at price ``opened`` closes."""
    step = 64
    while first < len(price):
        away = np.abs(price[first : first + step] - opened) >= size
        k = int(away.argmax())
        if away[k]:
            return first + k
        first, step = first + step, 2 * step
    return None


def _after_extremes(price: np.ndarray, size: float) -> tuple[np.ndarray, list[int], list[float]]:
    """Prices that were a new high or low of the day and, for a bar opened at each, how many bars
    close after it and the price at which the last one leaves off."""
    high, low = np.maximum.accumulate(price), np.minimum.accumulate(price)
    new = np.flatnonzero(np.r_[True, (high[1:] > high[:-1]) | (low[1:] < low[:-1])]).tolist()
    after: dict[int, tuple[int, float]] = {}
    for at in reversed(new):
        # follow the bars from here until one closes where an earlier chain has been
        chain = [at]
        while chain[-1] not in after:
            following = _next_closing(price, chain[-1] + 1, price[chain[-1]], size)
            if following is None:
                after[chain[-1]] = (0, float(price[chain[-1]]))
            else:
                chain.append(following)
        count, last = after[chain[-1]]
        for back, tick in enumerate(reversed(chain)):
            after[tick] = (count + back, last)
    return price[new], [after[i][0] for i in new], [after[i][1] for i in new]


def _whole_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted ticks of one day of a contract at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        con, day = batch["con_id"].to_numpy(), batch["day"].to_numpy()
        cuts = [0, *(np.flatnonzero((con[1:] != con[:-1]) | (day[1:] != day[:-1])) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and (held[0]["con_id"].iat[0] != con[a] or held[0]["day"].iat[0] != day[a]):
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held, ignore_index=True)


def _frames(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of up to ``size``."""
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=[c.split()[0] for c in schema.split(", ")])


def _note_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each contract and day of the sorted ticks."""

    def notes() -> Iterator[tuple]:
        for ticks in _whole_days(batches):
            size = ticks["range_size"].iat[0]
            yield (ticks["con_id"].iat[0], ticks["day"].iat[0], size, *_after_extremes(ticks["price"].to_numpy(), size))

    return _frames(notes(), NOTE, 1000)


def _follow_days(days: pd.DataFrame) -> pd.DataFrame:
    """Price and number of the bar that is open as each day of a contract begins; null for the
    first, whose first tick opens the first bar."""
    opened, number, rows = None, 1, []
    for day in days.sort_values("day").itertuples():
        rows.append((day.con_id, day.day, opened, number))
        leaves, closed, last = (np.asarray(x) for x in (day.leaves, day.closed, day.last))
        if opened is None:
            number, opened = number + int(closed[0]), float(last[0])
            continue
        away = np.abs(leaves - opened) >= day.range_size
        if away.any():
            k = int(away.argmax())
            number, opened = number + 1 + int(closed[k]), float(last[k])
    return pd.DataFrame(rows, columns=["con_id", "day", "open", "bar_no"])


def _cut_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts of bars that lie in each day; only a bar's first part has its start and open,
    only its last one its end and close."""

    def parts() -> Iterator[tuple]:
        for ticks in _whole_days(batches):
            con_id, range_size, entry, number = (ticks[c].iat[0] for c in ("con_id", "range_size", "open", "bar_no"))
            ts, price, size = (ticks[c].to_numpy() for c in ("ts", "price", "size"))
            starts = pd.isna(entry)
            opened = price[0] if starts else entry
            begin, end = 0, 0
            start, first = (ts[0], opened) if starts else (None, None)
            while end is not None:
                end = _next_closing(price, begin, opened, range_size)
                stop = len(price) if end is None else end + 1
                held = np.append(price[begin:stop], opened)
                closing = (None, None) if end is None else (ts[end], price[end])
                yield con_id, number, start, closing[0], first, held.max(), held.min(), closing[1], int(size[begin:stop].sum())
                if end is not None:
                    begin, number, opened, start, first = stop, number + 1, price[end], ts[end], price[end]

    return _frames(parts(), PART)


def range_bars(ticks: DataFrame, contracts: DataFrame, ticks_per_range: float = 20.0) -> DataFrame:
    """Range bars per contract; range = ``ticks_per_range`` x the contract's min_tick.

    A bar closes at the first tick whose price is at least the range away from the bar's
    open; the next bar opens at that tick with volume 0.  The unfinished last bar is
    dropped.  No task reads more of a contract's ticks than those of a day.
    """
    sizes = contracts.select("con_id", (F.col("min_tick") * ticks_per_range).alias("range_size"))

    def by_day(rows: DataFrame) -> DataFrame:
        return rows.repartition("con_id", "day")

    # ticks that are equal in these columns make the same bars in any order
    in_order = ["con_id", "day", *TICK_ORDER, "size"]
    cleaned = clean_ticks(ticks).withColumn("day", F.unix_date(F.to_date("ts"))).where("day is not null").select(*in_order)
    # days are noted and cut from the same columns, so that both read one shuffle
    days = by_day(cleaned.join(sizes, "con_id"))

    noted = days.sortWithinPartitions(*in_order).select("con_id", "day", "range_size", "price")
    entries = noted.mapInPandas(_note_days, NOTE).groupBy("con_id").applyInPandas(_follow_days, ENTRY)
    opened = by_day(days.join(entries, ["con_id", "day"])).sortWithinPartitions(*in_order)
    size = F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    parts = opened.select("con_id", "day", "range_size", F.unix_micros("ts").alias("ts"), "price", size, "open", "bar_no").mapInPandas(_cut_days, PART)
    bars = parts.groupBy("con_id", "bar_no").agg(
        *(F.max(c).alias(c) for c in ("start_ts", "end_ts", "open", "high")), F.min("low").alias("low"), F.max("close").alias("close"), F.sum("volume").cast("bigint").alias("volume")
    )
    return bars.where("end_ts is not null").select(
        "con_id", "bar_no", F.timestamp_micros("start_ts").alias("start_ts"), F.timestamp_micros("end_ts").alias("end_ts"), "open", "high", "low", "close", "volume"
    )
