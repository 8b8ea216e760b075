"""Fund types a customer bought, holds or is suited to, and what follows from them.

A fund's type comes from its category tag (``dfType``) in the tag version in
force, matched by name to the fund-type dictionary. Both dimensions have a
fixed size and are broadcast; the customer-side tables are never broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.ranking import row_number_global
from fundlens.operators.affinity import current_tags
from fundlens.operators.performance import position_in_week_of
from fundlens.params import (EXCLUDED_FUND, FUND_CATEGORY_TAG, NEW_ISSUE_CODE,
                             PURCHASE_CODE)
from fundlens.sources.tables import latest_version, trim_cols


def clean_fund_trades(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Orders up to ``as_of`` (both dates), trimmed, the excluded fund removed.

    Rows sharing an order serial are copies, so repeats are dropped on the
    serial alone.
    """
    rows = fund_trades.where((F.col("etl_dt") <= F.lit(as_of)) & (F.col("occur_date") <= F.lit(as_of)))
    rows = trim_cols(rows, "cust_no", "fund_code", "business_code")
    return rows.where(F.col("fund_code") != EXCLUDED_FUND).dropDuplicates(["serial_no"])


def latest_purchases(fund_trades: DataFrame, as_of: date) -> DataFrame:
    """Latest real purchase or subscription of each fund by each customer.

    "Latest" is by load date, then business date, applied amount and
    confirmed amount (NULL lowest). A ``max`` over a struct in that order
    picks it in one aggregate that combines map-side.
    """
    rows = clean_fund_trades(fund_trades, as_of).where(
        F.col("business_code").isin(NEW_ISSUE_CODE, PURCHASE_CODE) & (F.col("app_amt") > 1))
    latest = rows.groupBy(F.col("cust_no").alias("uid"), "fund_code").agg(
        F.max(F.struct("etl_dt", "occur_date", "app_amt", "cfm_amt")).alias("_l"))
    return latest.select("uid", "fund_code", F.col("_l.app_amt").alias("app_amt"),
                         F.col("_l.cfm_amt").alias("cfm_amt"),
                         F.col("_l.occur_date").alias("occur_date"),
                         F.lit(as_of).alias("init_date"))


def fund_type_of_funds(instrument_tags: DataFrame, fund_types: DataFrame, as_of: date) -> DataFrame:
    """(fund code, fund type) through category tags and the type dictionary.

    Both dimensions are of the version in force; rows equal after trimming
    count once. A fund with two category tags maps to two types.
    """
    tags = current_tags(instrument_tags, as_of).where(
        (F.col("species_type") == "fund") & (F.col("tag_type") == FUND_CATEGORY_TAG))
    tags = tags.select("code", "tag_value").distinct()
    types = latest_version(fund_types, "init_date", as_of).select(
        F.trim("fund_type").alias("fund_type"), "fund_type_name").distinct()
    return tags.join(F.broadcast(types), tags["tag_value"] == types["fund_type_name"]).select(
        F.col("code").alias("fund_code"), "fund_type")


def purchased_fund_types(purchases: DataFrame, instrument_tags: DataFrame,
                         fund_types: DataFrame, as_of: date) -> DataFrame:
    """Fund type of every fund a customer bought; unmapped funds drop out."""
    mapping = fund_type_of_funds(instrument_tags, fund_types, as_of)
    return purchases.select("uid", "fund_code").join(F.broadcast(mapping), "fund_code").select(
        "uid", "fund_code", "fund_type", F.lit(as_of).alias("init_date"))


def held_funds_on(fund_holdings: DataFrame, as_of: date) -> DataFrame:
    rows = fund_holdings.where((F.col("etl_dt") == F.lit(as_of)) & (F.col("stock_balance") > 10))
    rows = trim_cols(rows, "cust_no", "fund_code").where(F.col("fund_code") != EXCLUDED_FUND)
    return rows.select(F.col("cust_no").alias("uid"), "fund_code").distinct()


def held_fund_types(fund_holdings: DataFrame, instrument_tags: DataFrame,
                    fund_types: DataFrame, as_of: date) -> DataFrame:
    """Distinct fund types of the funds a customer holds (balance > 10) on D."""
    mapping = fund_type_of_funds(instrument_tags, fund_types, as_of)
    held = held_funds_on(fund_holdings, as_of).join(F.broadcast(mapping), "fund_code")
    return held.select("uid", F.lit("hold").alias("type"),
                       F.col("fund_type").alias("cust_fundtype")).distinct()


# Suitability rules: for each (position class, return against the benchmark),
# the first risk-score lower bound the customer reaches gives the fund type;
# below every bound the type is 106 (short-term bond). Type codes: 100 equity or
# enhanced index, 108 passive index, 101 equity-biased hybrid, 102 balanced,
# 104 bond, 105 absolute return, 106 short-term bond.
SUITABILITY_RULES = {
    ("heavy", "lags"): [(70, "100"), (65, "108"), (50, "101"), (40, "102"), (30, "104"), (25, "105")],
    ("heavy", "beats"): [(70, "100"), (60, "101"), (50, "102"), (30, "104"), (20, "105")],
    ("light", "beats"): [(60, "100"), (50, "101"), (40, "102"), (30, "104"), (25, "105")],
    ("light", "lags"): [(70, "100"), (60, "108"), (50, "101"), (40, "102"), (20, "104"), (10, "105")],
    ("empty", "any"): [(60, "100"), (50, "101"), (45, "102"), (30, "104"), (25, "105")],
}
FALLBACK_TYPE = "106"
HEAVY_POSITION = 50


def _first_bound(score, rules):
    expr = None
    for bound, kind in rules:
        cond = score >= bound
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise(FALLBACK_TYPE)


def suitable_type_expr(position, ret, index, score):
    """The rule table as one ``CASE`` expression (generated from the rule data)."""
    beats = ret >= index
    heavy = position >= HEAVY_POSITION
    light = (position > 0) & (position < HEAVY_POSITION)
    known = ret.isNotNull() & index.isNotNull()
    r = SUITABILITY_RULES
    return (F.when(position == 0, _first_bound(score, r[("empty", "any")]))
            .when(heavy & known & ~beats, _first_bound(score, r[("heavy", "lags")]))
            .when(heavy & known & beats, _first_bound(score, r[("heavy", "beats")]))
            .when(light & known & beats, _first_bound(score, r[("light", "beats")]))
            .when(light & known & ~beats, _first_bound(score, r[("light", "lags")])))


def benchmark_return(index_returns: DataFrame, benchmark: str, as_of: date) -> float | None:
    """One-year change of the benchmark on D, from its latest load on or before D.

    A single number, read once before the customer-side plan is built.
    """
    rows = index_returns.where(
        (F.col("secucode") == benchmark) & (F.col("tradedate") == F.lit(as_of))
        & (F.col("init_date") <= F.lit(as_of)))
    return rows.agg(F.max_by("chg_1y", "init_date")).first()[0]


def suitable_fund_type(weekly: DataFrame, returns: DataFrame, risk: DataFrame,
                       index_returns: DataFrame, benchmark: str, as_of: date) -> DataFrame:
    """Suitable fund type from stock position, return against a benchmark and risk.

    Customers: the weekly position of the week containing D, with a risk score.
    """
    week = position_in_week_of(weekly, as_of).select("uid", "stock_position")
    scored = risk.where(F.col("risk_score").isNotNull()).select("uid", "score")
    joined = (week.join(scored, "uid")
              .join(returns.select("uid", "profit_ratio"), "uid", "left"))
    index = F.lit(benchmark_return(index_returns, benchmark, as_of)).cast("double")
    kind = suitable_type_expr(F.col("stock_position"), F.col("profit_ratio"), index, F.col("score"))
    return joined.select("uid", F.lit("suitable").alias("type"), kind.alias("cust_fundtype"))


def preferred_fund_types(held: DataFrame, suitable: DataFrame, as_of: date) -> DataFrame:
    """Distinct union of held and suitable types (NULL suitable types kept)."""
    cols = ["uid", "type", "cust_fundtype"]
    return (held.select(*cols).unionByName(suitable.select(*cols)).distinct()
            .withColumn("init_date", F.lit(as_of)))


def _via(preferred: DataFrame) -> DataFrame:
    """Per (customer, type): 'hold', 'suitable' or 'both'."""
    typed = preferred.where(F.col("cust_fundtype").isNotNull())
    agg = typed.groupBy("uid", F.col("cust_fundtype").alias("fund_type")).agg(
        F.max((F.col("type") == "hold").cast("int")).alias("_h"),
        F.max((F.col("type") == "suitable").cast("int")).alias("_s"))
    return agg.select("uid", "fund_type",
                      F.when((F.col("_h") == 1) & (F.col("_s") == 1), "both")
                      .when(F.col("_h") == 1, "hold").otherwise("suitable").alias("via"))


def unseen_fund_candidates(preferred: DataFrame, purchases: DataFrame, fund_holdings: DataFrame,
                           instrument_tags: DataFrame, fund_types: DataFrame,
                           as_of: date) -> DataFrame:
    """Funds of each customer's preferred types that the customer neither bought nor holds.

    Each customer's bought and held funds are attached as a list first; the
    type → funds table is a dimension (broadcast), so the rows that customers
    are expanded to stay where they are made.
    """
    mapping = fund_type_of_funds(instrument_tags, fund_types, as_of).where(
        F.col("fund_code") != EXCLUDED_FUND).distinct()
    seen = purchases.select("uid", "fund_code").unionByName(held_funds_on(fund_holdings, as_of)).groupBy(
        "uid").agg(F.collect_set("fund_code").alias("seen"))
    candidates = _via(preferred).join(seen, "uid", "left").join(F.broadcast(mapping), "fund_type")
    return candidates.where(~F.coalesce(F.array_contains("seen", F.col("fund_code")), F.lit(False))).select(
        "uid", "fund_code", "fund_type", "via")


def new_fund_campaign_targets(propensity: DataFrame, preferred: DataFrame, fund_type: str,
                              threshold: float = 2.5) -> DataFrame:
    """Customers likely to subscribe to a new fund of ``fund_type``, ranked by score.

    Rank is by score descending, then uid; it is computed without an
    un-partitioned window (range buckets plus offsets).
    """
    likely = propensity.where(F.col("score") >= threshold).select("uid", "score")
    typed = _via(preferred).where(F.col("fund_type") == fund_type).select("uid", "via")
    targets = likely.join(typed, "uid")
    ranked = row_number_global(targets, [F.col("score").desc(), F.col("uid").asc()], out="rank")
    return ranked.select("uid", "score", "via", "rank")
