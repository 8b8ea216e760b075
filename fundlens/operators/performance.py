"""Return, drawdown, holding period and stock position of each customer.

Daily profit rows are first rolled up per customer, business day and load
date (``daily_pnl``). Everything per customer downstream works on that
roll-up, which has at most one row per customer and business day and load
date, so a customer with a huge number of securities costs no more in the
per-customer windows than anyone else.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import money, ratio_pct, round_half_away, zero_if_null
from fundlens.params import week_monday
from fundlens.sources.tables import between, latest_version, parse_yyyymmdd, trim_cols

PNL_MONEY = ["current_position_asset", "current_midway_asset", "current_debt",
             "d_begin_position", "d_begin_midway_asset", "d_begin_debt",
             "d_asset_in", "d_asset_out", "d_profit"]
DAY = ["cust_no", "occur_date", "etl_dt"]
DAILY_PNL_COLUMNS = ["cust_no", "occur_date", *PNL_MONEY, "d_profit_rate", "init_date"]


def clean_security_pnl(security_pnl: DataFrame, start: date | None, as_of: date) -> DataFrame:
    """Security P&L rows loaded in ``[start, as_of]``: trimmed, typed, each once.

    The load-date filter reaches the Parquet scan. Rows are partitioned by
    customer, business day and load date, which puts repeats together. The
    daily roll-up groups by the same columns and needs no shuffle of its own;
    the rows of a large customer still spread over days.
    """
    rows = security_pnl.where(F.col("etl_dt") <= F.lit(as_of))
    if start is not None:
        rows = rows.where(F.col("etl_dt") >= F.lit(start))
    rows = trim_cols(rows, "cust_no", "fund_acct", "sec_code")
    rows = rows.withColumn("occur_date", parse_yyyymmdd("occur_date")).where(
        F.col("occur_date").isNotNull())
    return rows.repartition(*DAY).dropDuplicates()


def daily_rate(profit, begin_position, begin_midway, begin_debt, asset_in):
    """``round(100·profit / (opening position + in transit + debt + inflow), 4)``."""
    divisor = (zero_if_null(begin_position) + zero_if_null(begin_midway)
               + zero_if_null(begin_debt) + zero_if_null(asset_in))
    return ratio_pct(zero_if_null(profit), divisor, 4)


def daily_pnl(security_pnl: DataFrame, start: date | None, as_of: date) -> DataFrame:
    """One row per (customer, business day, load date) with the day's return rate.

    A row loaded late stays in its own load-date group, so each load-date
    partition can be rebuilt on its own. The source's own rate column is not
    used; the rate is recomputed from the rolled-up sums.
    """
    rows = clean_security_pnl(security_pnl, start, as_of)
    sums = rows.groupBy(*DAY).agg(
        *[money(F.sum(c)).alias(c) for c in PNL_MONEY])
    return sums.select(
        "cust_no", "occur_date", *PNL_MONEY,
        daily_rate(F.col("d_profit"), F.col("d_begin_position"),
                   F.col("d_begin_midway_asset"), F.col("d_begin_debt"),
                   F.col("d_asset_in")).alias("d_profit_rate"),
        F.col("etl_dt").alias("init_date"))


def _opening_base():
    return (zero_if_null("d_begin_position") + zero_if_null("d_begin_midway_asset")
            + zero_if_null("d_begin_debt"))


def period_return(daily: DataFrame, start: date, as_of: date) -> DataFrame:
    """Return over ``[start, as_of]``: profit over (opening base + inflows), in percent.

    The base is the opening position, in-transit asset and debt of the
    customer's first row (lowest load date, then business day); outflows are
    ignored. The two dates are ordered as one number, which lets Spark
    aggregate by hash instead of sorting all days first.
    """
    order = F.unix_date("init_date").cast("long") * (1 << 32) + F.unix_date("occur_date")
    rows = daily.where(between("init_date", start, as_of))
    per_customer = rows.groupBy(F.col("cust_no").alias("uid")).agg(
        F.sum("d_profit").alias("_profit"), F.sum("d_asset_in").alias("_in"),
        F.min_by(_opening_base(), order).alias("_base"))
    return per_customer.select(
        "uid", F.lit(start).alias("start_time"), F.lit(as_of).alias("end_time"),
        F.lit("1Y").alias("type"),
        ratio_pct(zero_if_null("_profit"), F.col("_base") + zero_if_null("_in"), 4).alias("profit_ratio"),
        F.lit(as_of).alias("init_date"))


def return_curve(daily: DataFrame, start: date, as_of: date) -> DataFrame:
    """Cumulative return at every business day of ``[start, as_of]``.

    Late loads of one business day are merged first, then a running sum per
    customer replaces the quadratic "every earlier day" self-join. The base
    comes from the same window with an unbounded frame, so one sort serves both.
    """
    rows = daily.where(between("init_date", start, as_of))
    per_day = rows.groupBy(F.col("cust_no").alias("uid"), "occur_date").agg(
        F.sum("d_profit").alias("_profit"), F.sum("d_asset_in").alias("_in"),
        F.min("init_date").alias("_loaded"), F.min_by(_opening_base(), "init_date").alias("_base"))
    by_day = Window.partitionBy("uid").orderBy("occur_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    curve = per_day.select(
        "uid", "occur_date",
        F.sum("_profit").over(running).alias("_cum_profit"),
        F.sum("_in").over(running).alias("_cum_in"),
        F.min(F.struct("_loaded", "occur_date", "_base")).over(whole).alias("_first"))
    return curve.select(
        "uid", "occur_date", money("_cum_profit").alias("sum_profit"),
        ratio_pct(zero_if_null("_cum_profit"),
                  F.col("_first._base") + zero_if_null("_cum_in"), 4).alias("profit_ratio"))


def max_drawdown(curve: DataFrame, start: date, as_of: date) -> DataFrame:
    """Largest fall of the return curve from its running peak, per customer.

    Drawdown = (peak − r) / (1 + peak/100), the loss relative to the value at
    the peak. The peak is not seeded with 0: a loss on the first day is no
    drawdown.
    """
    running = Window.partitionBy("uid").orderBy("occur_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    peak = F.max("profit_ratio").over(running)
    with_peak = curve.select("uid", "profit_ratio", peak.alias("_peak"))
    daily_dd = F.when(F.col("_peak") == -100, F.lit(0.0)).otherwise(
        round_half_away((F.col("_peak") - F.col("profit_ratio"))
                        / (F.lit(1.0) + F.col("_peak") / 100.0), 4))
    worst = with_peak.groupBy("uid").agg(F.max(daily_dd).alias("max_retracement"))
    return worst.select("uid", F.lit(start).alias("start_time"),
                        F.lit(as_of).alias("end_time"), F.lit("1Y").alias("type"),
                        "max_retracement", F.lit(as_of).alias("init_date"))


LINE = ["cuid", "cust_no", "sec_code"]


def holding_spells(stock_holdings: DataFrame, start: date, as_of: date) -> DataFrame:
    """Closed spells of unchanged stock balance that ended in ``[start, as_of]``.

    A snapshot closes a spell when the next snapshot of the same account,
    customer and security (by load date, then business day) is missing or
    has another balance; gaps in dates do not. The spell began at the first
    load date in all history with the same balance and cost. The holdings
    are hash partitioned by line once: removing repeats, the next-row lookup
    (``lead``) and the first-date lookup all run on that partitioning.
    """
    rows = stock_holdings.where(F.col("etl_dt") <= F.lit(as_of))
    rows = trim_cols(rows, "cuid", "cust_no", "sec_code", "sec_type")
    rows = (rows.repartition(*LINE).dropDuplicates()
            .where(F.col("stock_balance").isNotNull() & F.col("cost_amount").isNotNull()))
    order = Window.partitionBy(*LINE).orderBy(
        "etl_dt", "occur_date", "stock_balance", "cost_amount", "stock_asset")
    with_next = rows.select(
        *LINE, "stock_balance", "cost_amount", "etl_dt",
        F.lead("stock_balance").over(order).alias("_next_balance"),
        F.lead(F.lit(True)).over(order).alias("_has_next"))
    lot = Window.partitionBy(*LINE, "stock_balance", "cost_amount")
    with_begin = with_next.withColumn("bdate", F.min("etl_dt").over(lot))
    closing = with_begin.where(
        (F.col("_has_next").isNull() | (F.col("_next_balance") != F.col("stock_balance")))
        & between("etl_dt", start, as_of)
        & (F.col("bdate") < F.col("etl_dt"))
        & (F.col("etl_dt") != F.lit(as_of)))
    return closing.select(
        "cuid", F.col("cust_no").alias("uid"), "sec_code", "bdate",
        F.col("etl_dt").alias("edate"),
        F.datediff("etl_dt", "bdate").cast("int").alias("holdday"))


def holding_period(spells: DataFrame, start: date, as_of: date) -> DataFrame:
    """Mean spell length per account and customer, with a 0/1/2 class.

    The class uses the unrounded mean: up to 90 days short (0), under 270
    medium (1), otherwise long (2).
    """
    per_account = spells.groupBy("cuid", "uid").agg(F.avg("holdday").alias("_avg"))
    return per_account.select(
        "cuid", "uid", F.lit(start).alias("start_time"), F.lit(as_of).alias("end_time"),
        F.lit("1Y").alias("type"), round_half_away("_avg", 2).alias("holdday_avg"),
        F.when(F.col("_avg") <= 90, 0).when(F.col("_avg") < 270, 1).otherwise(2)
        .cast("int").alias("hold_stock"),
        F.lit(as_of).alias("init_date"))


def trading_week_bounds(trade_calendar: DataFrame, as_of: date) -> DataFrame:
    """First and last trading day of every Monday-based week of the calendar
    version in force at ``as_of``."""
    cal = latest_version(trade_calendar, "etl_dt", as_of)
    days = cal.select(parse_yyyymmdd("occur_date").alias("day")).where(
        F.col("day").isNotNull())
    weeks = days.groupBy(F.date_trunc("week", "day").cast("date").alias("week_start")).agg(
        F.min("day").alias("start_time"), F.max("day").alias("end_time"),
        F.count_distinct("day").cast("int").alias("trading_days"))
    return weeks


STOCK_TERMS = ["stk_gp_jz", "stk_gz_jz", "stk_hgt", "stk_sgt", "stk_rz", "amend_amt"]


def daily_position():
    """Share of stock in total assets, percent with 2 places (NULL-propagating)."""
    stock = F.col(STOCK_TERMS[0])
    for term in STOCK_TERMS[1:]:
        stock = stock + F.col(term)
    asset = F.col("asset_jz") + F.col("asset_rz")
    pos = (F.when(asset.isNull() | (asset == 0), F.lit(0.0))
           .when(stock.isNotNull(),
                 round_half_away(F.lit(100.0) * stock.cast("double") / asset.cast("double"), 2)))
    return asset.alias("_asset"), pos.alias("_position")


def position_in_week_of(weekly: DataFrame, as_of: date) -> DataFrame:
    """The weekly position rows of the week that holds ``as_of``, whatever its weekday."""
    return weekly.where(F.date_trunc("week", "init_date").cast("date") == F.lit(week_monday(as_of)))


def assets_in_week_of(cust_assets: DataFrame, as_of: date) -> DataFrame:
    """The asset rows that the weekly position of the week holding ``as_of`` is made from."""
    return cust_assets.where(F.date_trunc("week", "occur_date").cast("date") == F.lit(week_monday(as_of)))


def spells_by_customer(spells: DataFrame) -> DataFrame:
    """Number, mean and longest of a customer's closed holding spells over all accounts."""
    return spells.groupBy("uid").agg(
        F.count(F.lit(1)).alias("spells"), round_half_away(F.avg("holdday"), 2).alias("holdday_avg"),
        F.max("holdday").cast("int").alias("holdday_max"))


def weekly_position(cust_assets: DataFrame, trade_calendar: DataFrame,
                    start: date, as_of: date) -> DataFrame:
    """Asset-weighted mean, highest and lowest stock position per customer and week.

    Repeats are removed on the whole row; the weekly aggregate combines
    map-side before its shuffle. Week bounds come from the calendar version
    in force at ``as_of``; that table has one row per week, so it is broadcast.
    """
    rows = cust_assets.where(between("etl_dt", start, as_of))
    rows = trim_cols(rows, "cust_no").withColumn(
        "_week", F.date_trunc("week", "occur_date").cast("date"))
    rows = rows.dropDuplicates()
    asset, position = daily_position()
    daily = rows.select("cust_no", "_week", asset, position)
    both = F.col("_asset").isNotNull() & F.col("_position").isNotNull()
    weekly = daily.groupBy("cust_no", "_week").agg(
        F.sum(F.when(both, F.col("_asset") * F.col("_position").cast("decimal(17,2)"))).cast("double").alias("_num"),
        F.sum("_asset").cast("double").alias("_den"),
        F.max("_position").alias("max_stk_position"),
        F.min("_position").alias("min_stk_position"))
    bounds = trading_week_bounds(trade_calendar, as_of)
    joined = weekly.join(F.broadcast(bounds), weekly["_week"] == bounds["week_start"], "left")
    return joined.select(
        F.col("cust_no").alias("uid"), "start_time", "end_time", F.lit("1W").alias("type"),
        F.when(F.col("_den").isNull() | (F.col("_den") == 0), F.lit(0.0))
        .otherwise(round_half_away(F.col("_num") / F.col("_den"), 4)).alias("stock_position"),
        "max_stk_position", "min_stk_position", F.col("end_time").alias("init_date"))
