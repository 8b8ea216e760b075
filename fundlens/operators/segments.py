"""Customer segments and risk tolerance.

Segments flag fund users (recent or within a year), stock users and new
customers. Risk tolerance blends the customer's drawdown percentile among
active investors with the self-declared risk grade.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.numeric import round_half_away
from fundlens.functions.ranking import rank_min
from fundlens.operators.tables import written_once
from fundlens.params import EXCLUDED_FUND
from fundlens.sources.tables import (active_individual, between, latest_customer_info,
                                     parse_yyyymmdd, trim_cols)


def stock_activity(stock_holdings: DataFrame, start: date, as_of: date) -> DataFrame:
    """Customers with any stock snapshot loaded in ``[start, as_of]``.

    Despite the historical column name ``has_trade`` this marks holding, not
    trading; snapshots with NULL balances still count.
    """
    rows = stock_holdings.where(between("etl_dt", start, as_of))
    return (rows.select(F.trim("cust_no").alias("uid")).distinct()
            .withColumn("has_trade", F.lit(1)))


_INFO = T.StructType([T.StructField(n, t) for n, t in [
    ("etl_dt", T.DateType()), ("cust_status", T.StringType()), ("is_org", T.StringType()),
    ("open_date", T.StringType()), ("close_date", T.StringType())]])


def _segment_union(fund_rows: DataFrame, activity: DataFrame, cust_info: DataFrame,
                   as_of: date) -> DataFrame:
    """All segment evidence in one table keyed by uid, for a single aggregate.

    Fund evidence, stock activity and customer versions are stacked with
    NULL padding and reduced by one ``groupBy``: each source is combined
    map-side, and the only shuffle is on uid.
    """
    null_info = F.lit(None).cast(_INFO)
    fund = fund_rows.select("uid", "f_recent", F.lit(1).alias("f_any"),
                            F.lit(None).cast("int").alias("s_any"), null_info.alias("info"))
    stock = activity.select("uid", F.lit(None).cast("int").alias("f_recent"),
                            F.lit(None).cast("int").alias("f_any"), F.lit(1).alias("s_any"),
                            null_info.alias("info"))
    info_rows = cust_info.where(F.col("etl_dt") <= F.lit(as_of))
    info = info_rows.select(
        F.trim("cust_no").alias("uid"), F.lit(None).cast("int").alias("f_recent"),
        F.lit(None).cast("int").alias("f_any"), F.lit(None).cast("int").alias("s_any"),
        F.struct("etl_dt", "cust_status", "is_org", "open_date", "close_date").alias("info"))
    return fund.unionByName(stock).unionByName(info).groupBy("uid").agg(
        F.max("f_recent").alias("f_recent"), F.max("f_any").alias("f_any"),
        F.max("s_any").alias("s_any"), F.max("info").alias("info"))


def _segment_flags(evidence: DataFrame, as_of: date, month_ago: date) -> DataFrame:
    active = active_individual("info.cust_status", "info.is_org")
    opened = parse_yyyymmdd(F.col("info.open_date"))
    is_open = F.trim(F.col("info.close_date")) == ""
    fund = (F.when(F.col("f_recent") == 1, 1).when(F.col("f_any") == 1, 2).otherwise(0))
    stock = F.when((F.col("s_any") == 1) & active & (opened <= F.lit(month_ago)), 1).otherwise(0)
    new = F.when(active & is_open & (opened > F.lit(month_ago)), 1).otherwise(0)
    flagged = evidence.select(
        "uid", fund.cast("int").alias("is_fund_user"), stock.cast("int").alias("is_stock_user"),
        new.cast("int").alias("is_new_user"),
        F.coalesce(active & is_open, F.lit(False)).alias("_open_active"))
    keep = ((F.col("is_fund_user") != 0) | (F.col("is_stock_user") != 0)
            | (F.col("is_new_user") != 0) | F.col("_open_active"))
    return flagged.where(keep).select(
        "uid", "is_fund_user", "is_stock_user", "is_new_user", F.lit(as_of).alias("init_date"))


def customer_segments(cust_info: DataFrame, fund_holdings: DataFrame, activity: DataFrame,
                      as_of: date, six_months_ago: date, one_year_ago: date,
                      month_ago: date) -> DataFrame:
    """Fund user (1 within six months, 2 within a year), stock user, new customer.

    Rows: every customer with a flag, plus every open active individual.
    """
    holdings = trim_cols(fund_holdings.where(between("etl_dt", one_year_ago, as_of)),
                         "cust_no", "fund_code")
    fund_rows = holdings.where(
        (F.col("fund_code") != EXCLUDED_FUND) & (F.col("stock_asset") > 10)).select(
        F.col("cust_no").alias("uid"),
        (F.col("etl_dt") >= F.lit(six_months_ago)).cast("int").alias("f_recent"))
    evidence = _segment_union(fund_rows, activity, cust_info, as_of)
    return _segment_flags(evidence, as_of, month_ago)


def customer_segments_legacy(cust_info: DataFrame, fund_trades: DataFrame, activity: DataFrame,
                             as_of: date, month_ago: date) -> DataFrame:
    """Older rules: a fund user is anyone with a real fund order before ``as_of``."""
    trades = trim_cols(fund_trades.where(F.col("etl_dt") < F.lit(as_of)), "cust_no", "fund_code")
    fund_rows = trades.where(
        (F.col("fund_code") != EXCLUDED_FUND) & (F.col("app_amt") > 1)
        & (F.col("occur_date") < F.lit(as_of))).select(
        F.col("cust_no").alias("uid"), F.lit(1).alias("f_recent"))
    evidence = _segment_union(fund_rows, activity, cust_info, as_of)
    return _segment_flags(evidence, as_of, month_ago)


# Points of the self-declared risk grade (C1 most cautious … C5 most daring).
GRADE_POINTS = {"C1": 0, "C2": 25, "C3": 50, "C4": 75, "C5": 100}
UNKNOWN_GRADE_POINTS = 50


def grade_points(grade: Column) -> Column:
    expr = None
    for g, pts in GRADE_POINTS.items():
        expr = F.when(grade == g, pts) if expr is None else expr.when(grade == g, pts)
    return expr.otherwise(UNKNOWN_GRADE_POINTS).cast("int")


def legacy_grade_points(grade: Column) -> Column:
    """Older mapping: any label starting with C1 is the most cautious grade."""
    expr = F.when(F.substring(grade, 1, 2) == "C1", 0)
    for g, pts in GRADE_POINTS.items():
        if g != "C1":
            expr = expr.when(grade == g, pts)
    return expr.otherwise(UNKNOWN_GRADE_POINTS).cast("int")


def risk_population(drawdown: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers ranked for risk: stock users and recent fund users with a drawdown."""
    investors = segments.where((F.col("is_stock_user") == 1) | (F.col("is_fund_user") == 1))
    return drawdown.select("uid", "max_retracement").join(
        investors.select("uid"), "uid", "left_semi")


def drawdown_percentile(population: DataFrame) -> DataFrame:
    """``pct = 100·rank/n`` with ``rank`` = 1 + customers with a smaller drawdown.

    Ranking reads the population twice, so it is written once rather than
    computed twice from the daily profits.
    """
    ranked = rank_min(written_once(population, "risk-population"), "max_retracement", out="_rank", count_out="_n")
    return ranked.withColumn("_pct", F.lit(100.0) * F.col("_rank") / F.col("_n")).drop(
        "_rank", "_n")


def _risk_output(scored: DataFrame, risk: Column, eligible: Column, as_of: date) -> DataFrame:
    """The score is the mean of the risk grade and the percentile as given."""
    return scored.select(
        "uid", F.when(eligible, risk).cast("int").alias("risk_score"),
        F.when(eligible, round_half_away("_pct", 2)).alias("max_retracement_score"),
        F.when(eligible & risk.isNotNull(),
               round_half_away(F.col("_pct") / 2 + risk / 2, 2)).alias("score"),
        F.lit(as_of).alias("init_date"))


def risk_tolerance(drawdown: DataFrame, segments: DataFrame, cust_info: DataFrame,
                   as_of: date, percentile: DataFrame | None = None) -> DataFrame:
    """Half drawdown percentile, half risk grade, for active individuals with assets."""
    pct = percentile if percentile is not None else drawdown_percentile(
        risk_population(drawdown, segments))
    info = latest_customer_info(cust_info, as_of, [
        "cust_status", "is_org", "risk_tolerance", "max_net_asset"]).select(
        F.col("cust_no").alias("uid"), "cust_status", "is_org", "risk_tolerance", "max_net_asset")
    scored = pct.join(info, "uid", "left")
    eligible = F.coalesce(active_individual() & (F.col("max_net_asset") > 0), F.lit(False))
    return _risk_output(scored, grade_points(F.col("risk_tolerance")), eligible, as_of)


def risk_tolerance_legacy(drawdown: DataFrame, segments: DataFrame, risk_label: DataFrame,
                          as_of: date) -> DataFrame:
    """Older risk tolerance: grade from a separate risk label, no eligibility filter.

    ``risk_label`` has one row per customer (``uid``, ``label``); customers
    without a label row get no score.
    """
    pct = drawdown_percentile(risk_population(drawdown, segments))
    scored = pct.join(risk_label.select("uid", "label", F.lit(True).alias("_has")), "uid", "left")
    risk = F.when(F.col("_has"), legacy_grade_points(F.col("label")))
    return _risk_output(scored, risk, F.lit(True), as_of)


def risk_label_from_customers(cust_info: DataFrame, as_of: date) -> DataFrame:
    """Risk label per customer from the latest customer version, in any status."""
    return latest_customer_info(cust_info, as_of, ["risk_tolerance"]).select(
        F.col("cust_no").alias("uid"), F.col("risk_tolerance").alias("label"))


def approximate_percentile(population: DataFrame, resolution: int = 1000,
                           relative_error: float = 1e-5) -> DataFrame:
    """Drawdown percentile from a quantile sketch instead of a global ordering.

    One mergeable aggregate computes ``resolution`` quantiles and the
    population size; only those numbers reach the driver. Each customer's
    share of strictly smaller drawdowns is read from the quantiles by binary
    search (``Bucketizer``), so the value is within ``100/resolution`` points
    (plus the sketch error) of the exact percentile, monotone in the drawdown
    and equal for equal drawdowns.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [k / resolution for k in range(1, resolution + 1)]
    accuracy = int(round(1.0 / relative_error))
    row = population.agg(
        F.percentile_approx("max_retracement", probs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n")).first()
    if row is None or not row["n"]:
        return population.withColumn("_pct", F.lit(None).cast("double")).select("uid", "_pct")
    quantiles, n = [float(q) for q in row["q"]], int(row["n"])
    uniq, upto = [], []
    for q in quantiles:
        if uniq and uniq[-1] == q:
            upto[-1] += 1
        else:
            uniq.append(q)
            upto.append((upto[-1] if upto else 0) + 1)
    before = [0] + upto[:-1]
    splits = [float("-inf")] + uniq + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(
        population.withColumn("_v", F.col("max_retracement").cast("double")))
    idx = F.col("_b").cast("int")
    lit_uniq = F.array(*[F.lit(v) for v in [float("-inf")] + uniq])
    lit_upto = F.array(*[F.lit(v) for v in [0] + upto])
    lit_before = F.array(*[F.lit(v) for v in [0] + before])
    below = F.when(F.element_at(lit_uniq, idx + 1) == F.col("_v"),
                   F.element_at(lit_before, idx + 1)).otherwise(F.element_at(lit_upto, idx + 1))
    pct = F.lit(100.0) * below / resolution + F.lit(100.0 / n)
    return bucketed.select("uid", round_half_away(
        F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0)), 2).alias("_pct"))


def risk_tolerance_approx(drawdown: DataFrame, segments: DataFrame, cust_info: DataFrame,
                          as_of: date, resolution: int = 1000) -> DataFrame:
    """Risk tolerance with the percentile read from a quantile sketch."""
    pct = approximate_percentile(risk_population(drawdown, segments), resolution)
    return risk_tolerance(drawdown, segments, cust_info, as_of, percentile=pct)
