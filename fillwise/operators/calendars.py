"""Exchange calendars: trading-hour strings parsed into UTC sessions, market status and
priorities, schedules, regional overlap, ticks inside sessions, holiday calendars.

Sessions come from the contract master, which does not grow with the data, so session
tables are small and are broadcast; hour grids and date spines are generated with
``sequence`` + ``explode`` from parameters, never by cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.session import utc_time

SEGMENT = r"^(\d{8}):(\d{4})-(\d{8}):(\d{4})$"
CLOSED = r"^(\d{8}):CLOSED$"

#: Connection priority per exchange; any other exchange is LOW.
EXCHANGE_PRIORITY = {
    "SMART": "CRITICAL",
    "NYSE": "CRITICAL",
    "NASDAQ": "CRITICAL",
    "CME": "HIGH",
    "EUREX": "HIGH",
    "HKFE": "NORMAL",
    "JPX": "NORMAL",
    "KRX": "NORMAL",
}

#: Region of an exchange for overlap reports; any other exchange is 'other'.
EXCHANGE_REGION = {
    "CME": "us", "CBOT": "us", "NYMEX": "us", "COMEX": "us", "NYSE": "us", "NASDAQ": "us", "ARCA": "us", "SMART": "us",
    "EUREX": "eu", "ICEEU": "eu", "LSE": "eu",
    "HKFE": "cn", "SGX": "cn", "JPX": "cn", "KSE": "cn", "KRX": "cn",
}


def mapped(col: str, mapping: dict[str, str], default: str) -> Column:
    expr = F.lit(default)
    for k, v in mapping.items():
        expr = F.when(F.col(col) == k, v).otherwise(expr)
    return expr


def _local_ts(day: Column, hhmm: Column) -> Column:
    return F.try_to_timestamp(F.concat(day, hhmm), F.lit("yyyyMMddHHmm"))


def contract_sessions(contracts: DataFrame, column: str = "trading_hours") -> DataFrame:
    """One row per parsed entry of each contract's hours string.

    Columns: con_id, exchange, trading_date (local start date), closed (CLOSED entry),
    start_utc, end_utc (null for CLOSED).  Malformed segments and null strings are skipped;
    local times are converted with the contract's time zone.
    """
    seg = contracts.select(
        "con_id", "exchange", "time_zone_id", F.explode(F.split(F.col(column), ";")).alias("seg")
    ).withColumn("seg", F.trim("seg"))
    sessions = seg.where(F.col("seg").rlike(SEGMENT)).select(
        "con_id",
        "exchange",
        F.try_to_timestamp(F.regexp_extract("seg", SEGMENT, 1), F.lit("yyyyMMdd")).alias("d"),
        F.lit(False).alias("closed"),
        F.to_utc_timestamp(_local_ts(F.regexp_extract("seg", SEGMENT, 1), F.regexp_extract("seg", SEGMENT, 2)), F.col("time_zone_id")).alias("start_utc"),
        F.to_utc_timestamp(_local_ts(F.regexp_extract("seg", SEGMENT, 3), F.regexp_extract("seg", SEGMENT, 4)), F.col("time_zone_id")).alias("end_utc"),
    ).where(F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull())
    closed = seg.where(F.col("seg").rlike(CLOSED)).select(
        "con_id",
        "exchange",
        F.try_to_timestamp(F.regexp_extract("seg", CLOSED, 1), F.lit("yyyyMMdd")).alias("d"),
        F.lit(True).alias("closed"),
        F.lit(None).cast("timestamp").alias("start_utc"),
        F.lit(None).cast("timestamp").alias("end_utc"),
    )
    out = sessions.unionByName(closed).where(F.col("d").isNotNull())
    return out.select("con_id", "exchange", F.to_date("d").alias("trading_date"), "closed", "start_utc", "end_utc")


def exchange_sessions(contracts: DataFrame) -> DataFrame:
    """Distinct open sessions per exchange (from all its contracts)."""
    s = contract_sessions(contracts)
    return s.where(~F.col("closed")).select("exchange", "trading_date", "start_utc", "end_utc").distinct()


def ticks_in_session(ticks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per distinct (con_id, ts): inside one of its contract's sessions (inclusive ends),
    or null when the contract's calendar has no entry within a day of the tick's date.

    Session rows are listed under every UTC date they touch so that the range test runs
    after an equi join on (con_id, date); both lookup tables are broadcast (they follow
    the contract master, not the ticks), so the ticks are shuffled once, for distinct.
    """
    entries = contract_sessions(contracts)
    by_day = entries.where(~F.col("closed")).select(
        F.col("con_id").alias("s_con"),
        F.col("start_utc").alias("s_start"),
        F.col("end_utc").alias("s_end"),
        F.explode(F.sequence(F.to_date("start_utc"), F.to_date("end_utc"))).alias("s_d"),
    )
    covered = (
        entries.select("con_id", F.explode(F.sequence(F.date_sub("trading_date", 1), F.date_add("trading_date", 1))).alias("d"))
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    t = ticks.select("con_id", "ts").distinct().withColumn("d", F.to_date("ts"))
    j = t.join(F.broadcast(covered), ["con_id", "d"], "left")
    cond = (
        (F.col("con_id") == F.col("s_con"))
        & (F.col("d") == F.col("s_d"))
        & (F.col("ts") >= F.col("s_start"))
        & (F.col("ts") <= F.col("s_end"))
    )
    hit = j.join(F.broadcast(by_day), cond, "left").select("con_id", "ts", "covered", F.col("s_start").isNotNull().alias("hit"))
    a = hit.groupBy("con_id", "ts").agg(F.max("covered").alias("covered"), F.max("hit").alias("hit"))
    return a.select("con_id", "ts", F.when(F.col("covered"), F.col("hit")).alias("in_session"))


def _hours(start: dt.datetime, end: dt.datetime) -> Column:
    return F.sequence(F.lit(utc_time(start)), F.lit(utc_time(end)), F.expr("INTERVAL 1 HOUR"))


def market_status(contracts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per exchange and full hour t in [start, end]: open flag, priority, close of the
    session containing t (earliest) and the next session opening after t.

    Sessions are listed under the grid hours they contain (an explode, not a join of every
    hour with every session); the next opening is a forward-looking window over the
    exchange's session starts merged with its grid hours.
    """
    s = exchange_sessions(contracts)
    exchanges = s.select("exchange").distinct()
    grid = exchanges.select("exchange", F.explode(_hours(start, end)).alias("t"))
    first = F.greatest(F.date_trunc("hour", F.col("start_utc") + F.expr("INTERVAL 3599999999 MICROSECONDS")), F.lit(utc_time(start)))
    last = F.least(F.date_trunc("hour", "end_utc"), F.lit(utc_time(end)))
    inside = (
        s.where(first <= last)
        .select("exchange", "end_utc", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("t"))
        .groupBy("exchange", "t")
        .agg(F.min("end_utc").alias("next_close"))
    )
    marks = grid.select("exchange", F.col("t").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp").alias("s")).unionByName(
        s.select("exchange", F.col("start_utc").alias("at"), F.lit(0).alias("kind"), F.col("start_utc").alias("s"))
    )
    w = Window.partitionBy("exchange").orderBy("at", "kind").rowsBetween(1, Window.unboundedFollowing)
    nxt = marks.withColumn("next_open", F.min("s").over(w)).where(F.col("kind") == 1).select(
        "exchange", F.col("at").alias("t"), "next_open"
    )
    out = grid.join(inside, ["exchange", "t"], "left").join(nxt, ["exchange", "t"], "left")
    return out.select(
        "exchange",
        "t",
        F.col("next_close").isNotNull().alias("is_open"),
        mapped("exchange", EXCHANGE_PRIORITY, "LOW").alias("priority"),
        "next_close",
        "next_open",
    )


def open_by_priority(contracts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per hour: any critical exchange open, any high-priority exchange open, and whether
    the gateway should stay connected."""
    st = market_status(contracts, start, end)
    hours = contracts.sparkSession.range(1).select(F.explode(_hours(start, end)).alias("t"))
    a = st.groupBy("t").agg(
        F.max((F.col("priority") == "CRITICAL") & F.col("is_open")).alias("critical_open"),
        F.max((F.col("priority") == "HIGH") & F.col("is_open")).alias("high_open"),
    )
    out = hours.join(a, "t", "left").select(
        "t",
        F.coalesce("critical_open", F.lit(False)).alias("critical_open"),
        F.coalesce("high_open", F.lit(False)).alias("high_open"),
    )
    return out.withColumn("should_connect", F.col("critical_open") | F.col("high_open"))


def market_schedule(contracts: DataFrame) -> DataFrame:
    """Per exchange: its distinct open sessions sorted by opening time."""
    s = exchange_sessions(contracts)
    packed = F.array_sort(F.collect_set(F.struct("start_utc", "end_utc", "trading_date")))
    a = s.groupBy("exchange").agg(packed.alias("__s"))
    reorder = F.transform(
        "__s",
        lambda x: F.struct(
            x["trading_date"].alias("trade_date"), x["start_utc"].alias("open_utc"), x["end_utc"].alias("close_utc")
        ),
    )
    return a.select("exchange", reorder.alias("sessions"))


def _merged(intervals: DataFrame, key: str) -> DataFrame:
    """Union of [start, end] intervals per key as disjoint intervals (islands)."""
    w = Window.partitionBy(key).orderBy("start_utc", "end_utc")
    prev_end = F.max("end_utc").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("__new", F.when(prev_end.isNull() | (F.col("start_utc") > prev_end), 1).otherwise(0))
    marked = marked.withColumn("__grp", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(key, "__grp").agg(F.min("start_utc").alias("start_utc"), F.max("end_utc").alias("end_utc")).drop("__grp")


def _by_date(intervals: DataFrame, key: str) -> DataFrame:
    """Intervals clipped to each UTC date they touch."""
    d = intervals.select(key, "start_utc", "end_utc", F.explode(F.sequence(F.to_date("start_utc"), F.to_date("end_utc"))).alias("utc_date"))
    day0 = F.col("utc_date").cast("timestamp")
    day1 = F.date_add("utc_date", 1).cast("timestamp")
    return d.select(
        key, "utc_date", F.greatest("start_utc", day0).alias("s"), F.least("end_utc", day1).alias("e")
    ).where(F.col("e") > F.col("s"))


def market_overlap(contracts: DataFrame) -> DataFrame:
    """Minutes per UTC date when two regions both have a session open.

    Each region's sessions are merged into disjoint intervals first, so the overlap of
    two regions is the sum of pairwise intersections of their merged pieces per date.
    """
    s = exchange_sessions(contracts).withColumn("region", mapped("exchange", EXCHANGE_REGION, "other"))
    pieces = _by_date(_merged(s.select("region", "start_utc", "end_utc"), "region"), "region")
    a = pieces.select(F.col("region").alias("region_a"), "utc_date", F.col("s").alias("sa"), F.col("e").alias("ea"))
    b = pieces.select(F.col("region").alias("region_b"), "utc_date", F.col("s").alias("sb"), F.col("e").alias("eb"))
    j = a.join(b, "utc_date").where(F.col("region_a") < F.col("region_b"))
    lo = F.greatest("sa", "sb")
    hi = F.least("ea", "eb")
    mins = (F.unix_micros(hi) - F.unix_micros(lo)) / 60e6
    return (
        j.where(hi > lo)
        .groupBy("region_a", "region_b", "utc_date")
        .agg(F.sum(mins).alias("overlap_minutes"))
        .where(F.col("overlap_minutes") > 0)
    )


def trading_days_between(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per market and month of [start, end]: trading days (weekdays not listed as
    holidays), listed holidays falling on weekdays, and weekend days."""
    markets = holidays.select("market").distinct()
    days = markets.select("market", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    hol = holidays.select("market", F.col("holiday_date").alias("day")).distinct().withColumn("__h", F.lit(True))
    j = days.join(hol, ["market", "day"], "left")
    weekend = F.dayofweek("day").isin(1, 7)
    return j.groupBy("market", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.when(~weekend & F.col("__h").isNull(), 1)).cast("bigint").alias("trading_days"),
        F.count(F.when(~weekend & F.col("__h"), 1)).cast("bigint").alias("holidays"),
        F.count(F.when(weekend, 1)).cast("bigint").alias("weekend_days"),
    )


def fixed_holidays_for_year(holidays: DataFrame, year: int) -> DataFrame:
    """Next year's fixed-date holidays not yet in the table (insert-ignore rows)."""
    fixed = holidays.where(F.col("is_fixed")).select(
        "market", F.month("holiday_date").alias("m"), F.dayofmonth("holiday_date").alias("dd"), "holiday_date",
        F.trim("holiday_name").alias("name"),
    )
    named = (
        fixed.where(F.col("name").isNotNull())
        .groupBy("market", "m", "dd")
        .agg(F.max(F.struct("holiday_date", "name")).alias("__n"))
    )
    md = fixed.select("market", "m", "dd").distinct().join(named, ["market", "m", "dd"], "left")
    text = F.format_string("%04d-%02d-%02d", F.lit(year), F.col("m"), F.col("dd"))
    date = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    rows = md.select(
        "market",
        date.alias("holiday_date"),
        F.coalesce(F.col("__n.name"), F.concat(F.col("market"), F.lit(" Holiday"))).alias("holiday_name"),
        F.lit(True).alias("is_fixed"),
    ).where(F.col("holiday_date").isNotNull())
    existing = holidays.select("market", "holiday_date").distinct()
    return rows.join(existing, ["market", "holiday_date"], "left_anti")


#: Markets of the holiday calendar.
MARKETS = ("US", "KR", "JP", "HK", "EU", "UK")

#: Holidays on the same month and day every year, per market: (month, day).
FIXED_HOLIDAYS = {
    "US": [(1, 1), (7, 4), (12, 25)],
    "KR": [(1, 1), (3, 1), (5, 5), (6, 6), (8, 15), (10, 3), (10, 9), (12, 25)],
    "JP": [(1, 1), (2, 11), (2, 23), (4, 29), (5, 3), (5, 4), (5, 5), (11, 3), (11, 23)],
}

#: Markets whose trading days decide a GLOBAL batch run.
GLOBAL_MARKETS = ("US", "KR", "JP", "HK", "EU")


def market_days(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per market and date of [start, end]: weekend flag, holiday flag and name (listed in
    the table or a fixed month-day of the market) and whether the market trades."""
    spark = holidays.sparkSession
    fixed_rows = [(m, mo, d) for m, days in FIXED_HOLIDAYS.items() for mo, d in days]
    fixed = spark.createDataFrame(fixed_rows, "market string, m int, dd int").withColumn("__f", F.lit(True))
    markets = spark.createDataFrame([(m,) for m in MARKETS], "market string")
    days = markets.select("market", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    listed = holidays.groupBy("market", F.col("holiday_date").alias("day")).agg(
        F.max(F.trim("holiday_name")).alias("name"), F.lit(True).alias("__l")
    )
    j = (
        days.join(listed, ["market", "day"], "left")
        .withColumn("m", F.month("day"))
        .withColumn("dd", F.dayofmonth("day"))
        .join(F.broadcast(fixed), ["market", "m", "dd"], "left")
    )
    weekend = F.dayofweek("day").isin(1, 7)
    holiday = F.col("__l").isNotNull() | F.col("__f").isNotNull()
    return j.select(
        "market",
        "day",
        weekend.alias("is_weekend"),
        holiday.alias("is_holiday"),
        F.when(holiday, F.coalesce(F.col("name"), F.concat(F.col("market"), F.lit(" Holiday")))).alias("holiday_name"),
        (~weekend & ~holiday).alias("is_trading_day"),
    )


def next_previous_trading_day(holidays: DataFrame, start: dt.date, end: dt.date, horizon: int = 10) -> DataFrame:
    """Per market and date: the first trading day after and before it within ``horizon``
    days (null when there is none)."""
    days = market_days(holidays, start - dt.timedelta(days=horizon), end + dt.timedelta(days=horizon))
    trading = days.where("is_trading_day").select("market", F.col("day").alias("td"))
    base = days.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))).select("market", "day")
    steps = base.select("market", "day", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    cand = steps.select(
        "market", "day", F.date_add("day", F.col("k")).alias("after"), F.date_sub("day", F.col("k")).alias("before")
    )
    nxt = cand.join(trading, (cand["market"] == trading["market"]) & (cand["after"] == trading["td"])).groupBy(
        cand["market"], cand["day"]
    ).agg(F.min("td").alias("next_trading_day"))
    prv = cand.join(trading, (cand["market"] == trading["market"]) & (cand["before"] == trading["td"])).groupBy(
        cand["market"], cand["day"]
    ).agg(F.max("td").alias("previous_trading_day"))
    return base.join(nxt, ["market", "day"], "left").join(prv, ["market", "day"], "left")


def holiday_info(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date: weekend flag, markets closed and open (a weekend alone does not close a
    market here) and the holiday name of each closed market, as (market, name) pairs."""
    d = market_days(holidays, start, end)
    return d.groupBy("day").agg(
        F.max("is_weekend").alias("is_weekend"),
        F.array_sort(F.collect_list(F.when(F.col("is_holiday"), F.col("market")))).alias("markets_closed"),
        F.array_sort(F.collect_list(F.when(~F.col("is_holiday"), F.col("market")))).alias("markets_open"),
        F.array_sort(F.collect_list(F.when(F.col("is_holiday"), F.struct("market", "holiday_name")))).alias("holiday_names"),
    )


def should_run(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date and market type: whether a batch should run.  GLOBAL runs when any of the
    main markets trades; a named market when it trades."""
    d = market_days(holidays, start, end)
    per_market = d.select("day", F.col("market").alias("market_type"), F.col("is_trading_day").alias("should_run"))
    glob = d.where(F.col("market").isin(*GLOBAL_MARKETS)).groupBy("day").agg(F.max("is_trading_day").alias("should_run"))
    return per_market.unionByName(glob.select("day", F.lit("GLOBAL").alias("market_type"), "should_run"))


def holiday_range(holidays: DataFrame, market: str, start: dt.date, end: dt.date) -> DataFrame:
    """Non-trading days of one market in [start, end], with the holiday name or
    'Weekend'."""
    d = market_days(holidays, start, end).where((F.col("market") == market) & ~F.col("is_trading_day"))
    return d.select("market", "day", F.coalesce("holiday_name", F.when(F.col("is_weekend"), F.lit("Weekend"))).alias("name"))


def session_types(contracts: DataFrame) -> DataFrame:
    """Each entry of every contract's hours string with its session type.

    An exchange has a midday break when some trading date of it has two sessions; for
    such exchanges the entry at position 0 of the string is MORNING and at position 1
    AFTERNOON, all others (and all entries of other exchanges) REGULAR.  Positions count
    over the whole string, CLOSED entries included.
    """
    seg = contracts.select(
        "con_id", "exchange", "time_zone_id", F.posexplode(F.split(F.col("trading_hours"), ";")).alias("pos", "seg")
    ).withColumn("seg", F.trim("seg"))
    parsed = seg.where(F.col("seg").rlike(SEGMENT)).select(
        "con_id",
        "exchange",
        "pos",
        F.to_date(F.try_to_timestamp(F.regexp_extract("seg", SEGMENT, 1), F.lit("yyyyMMdd"))).alias("trading_date"),
    ).where(F.col("trading_date").isNotNull())
    breaks = (
        parsed.groupBy("exchange", "con_id", "trading_date")
        .count()
        .where("count >= 2")
        .select("exchange")
        .distinct()
        .withColumn("has_break", F.lit(True))
    )
    t = parsed.join(breaks, "exchange", "left")
    kind = (
        F.when(F.col("has_break").isNull(), "REGULAR")
        .when(F.col("pos") == 0, "MORNING")
        .when(F.col("pos") == 1, "AFTERNOON")
        .otherwise("REGULAR")
    )
    return t.select("con_id", "exchange", "pos", "trading_date", kind.alias("session_type"))


def exchange_trading_days(contracts: DataFrame) -> DataFrame:
    """Per exchange and trading date of its calendar: whether any open session exists."""
    s = contract_sessions(contracts)
    return s.groupBy("exchange", "trading_date").agg(F.max(~F.col("closed")).alias("is_trading_day"))
