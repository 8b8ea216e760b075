"""The combined marketing profile and what is derived from it.

The profile joins five branches per customer: tag preference vector, preferred
fund types, holding cycle, new-issue propensity (with the push flag) and the
vector of fund types bought. Branches are stacked and reduced by one
aggregate on uid; vectors are built from small per-customer sets whose size
is bounded by the tag and fund-type dictionaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.gather import gather
from fundlens.functions.numeric import round_half_away

PROFILE_COLUMNS = ["tags_preference_vector", "buy_possibility", "hold_stock_cycle",
                   "buy_fund_type_vector", "user_like_fund_type_vector", "is_push"]
PUSH_THRESHOLD = 2.5


def two_decimals(col: Column) -> Column:
    """A number printed with exactly two decimals, rounded half away from zero."""
    return round_half_away(col, 2).cast("decimal(38,2)").cast("string")


def profile_parts(tag_scores: DataFrame, tag_dict: DataFrame, preferred: DataFrame,
                  holding: DataFrame, propensity_new: DataFrame, purchased: DataFrame,
                  type_dict: DataFrame, threshold: float = PUSH_THRESHOLD) -> DataFrame:
    """What each feature table adds to the profile of a customer, in one layout.

    A row carries one item of one branch; ``b_...`` tells which. Propensity
    below ``threshold`` adds nothing.
    """
    tags = tag_scores.select("uid", F.col("tag_type").alias("tag"), "score").join(
        F.broadcast(tag_dict), "tag", "left").select(
        "uid", F.when(F.col("position").isNotNull(), F.struct(
            F.col("position").alias("pos"),
            F.concat(F.col("position").cast("string"), F.lit("#"), two_decimals(F.col("score")))
            .alias("item"))).alias("tag_item"))
    bought = purchased.select("uid", "fund_type").join(
        F.broadcast(type_dict), "fund_type", "left").select(
        "uid", F.when(F.col("position").isNotNull(), F.struct(
            F.col("position").alias("pos"),
            F.concat(F.col("position").cast("string"), F.lit("#1")).alias("item"))).alias("type_item"))
    likes = preferred.select("uid", F.col("cust_fundtype").alias("code"))
    cycle = holding.select("uid", (F.col("holdday_avg") / 30.0).alias("cycle"))
    push = propensity_new.where(F.col("score") >= threshold).select("uid", "score")

    def pad(df, **cols):
        names = {"tag_item": "struct<pos:int,item:string>", "code": "string", "cycle": "double",
                 "score": "decimal(10,2)", "type_item": "struct<pos:int,item:string>"}
        out = [F.col("uid")]
        for n, t in names.items():
            out.append(F.col(n) if n in cols else F.lit(None).cast(t).alias(n))
        for b in ("b_tag", "b_like", "b_cycle", "b_push", "b_type"):
            out.append(F.lit(b == cols.get("branch")).alias(b))
        return df.select(*out)

    return (pad(tags, tag_item=1, branch="b_tag")
            .unionByName(pad(likes, code=1, branch="b_like"))
            .unionByName(pad(cycle, cycle=1, branch="b_cycle"))
            .unionByName(pad(push, score=1, branch="b_push"))
            .unionByName(pad(bought, type_item=1, branch="b_type")))


def customer_profile(parts: DataFrame, as_of: date) -> DataFrame:
    """One profile row per customer found in any branch of ``profile_parts``.

    Vectors list distinct items sorted by dictionary position (``pos#score``
    for tags, ``pos#1`` for bought types; preferred types ``@``-joined in text
    order). A branch whose items are all unmatched gives ''; an absent branch
    gives NULL vectors and 0 numbers. Parts that are stored by customer are
    aggregated where they lie, without a shuffle.
    """
    agg = parts.groupBy("uid").agg(
        *[F.max(b).alias(b) for b in ("b_tag", "b_like", "b_cycle", "b_push", "b_type")],
        F.array_sort(F.collect_set("tag_item")).alias("_tags"),
        F.array_sort(F.collect_set("code")).alias("_codes"),
        F.sum(F.col("cycle").cast("decimal(28,15)")).cast("double").alias("_cycle"), F.max("score").alias("_score"),
        F.array_sort(F.collect_set("type_item")).alias("_types"))

    def vector(flag, arr, sep, pick=None):
        values = F.transform(arr, pick) if pick else arr
        return F.when(F.col(flag), F.concat_ws(sep, values))

    return agg.select(
        "uid",
        vector("b_tag", F.col("_tags"), ",", lambda x: x["item"]).alias("tags_preference_vector"),
        F.coalesce(F.col("_score"), F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")
        .alias("buy_possibility"),
        F.coalesce(F.col("_cycle"), F.lit(0.0)).alias("hold_stock_cycle"),
        vector("b_type", F.col("_types"), ",", lambda x: x["item"]).alias("buy_fund_type_vector"),
        vector("b_like", F.col("_codes"), "@").alias("user_like_fund_type_vector"),
        F.when(F.col("b_push"), 1).otherwise(0).cast("int").alias("is_push"),
        F.lit(as_of).alias("init_date"))


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose profile was added, removed or changed between two runs.

    Values compare NULL-safe; the run date is ignored. The remaining columns
    carry the newer values (NULL for removed customers).
    """
    old = before.select("uid", *[F.col(c).alias(f"_old_{c}") for c in PROFILE_COLUMNS],
                        F.lit(True).alias("_in_old"))
    new = after.select("uid", *PROFILE_COLUMNS, F.lit(True).alias("_in_new"))
    joined = old.join(new, "uid", "full")
    same = None
    for c in PROFILE_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_new").isNull(), "removed")
              .when(F.col("_in_old").isNull(), "added")
              .when(~same, "changed"))
    return joined.select("uid", change.alias("change"), *PROFILE_COLUMNS).where(
        F.col("change").isNotNull())


def profile_fields(profile: DataFrame) -> DataFrame:
    """A profile as (uid, field, value) text entries, the serving cache's form."""
    values = {
        "tags_preference_vector": F.col("tags_preference_vector"),
        "buy_fund_type_vector": F.col("buy_fund_type_vector"),
        "user_like_fund_type_vector": F.col("user_like_fund_type_vector"),
        "buy_possibility": F.col("buy_possibility").cast("decimal(10,2)").cast("string"),
        "is_push": F.col("is_push").cast("string"),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in values.items()])
    return profile.select("uid", F.explode(entries).alias("_e")).select(
        "uid", "_e.field", "_e.value")


def customer_feature_wide(segments: DataFrame, returns: DataFrame, drawdown: DataFrame,
                          holding: DataFrame, weekly_at_d: DataFrame, risk: DataFrame,
                          propensity_new: DataFrame, propensity_existing: DataFrame) -> DataFrame:
    """One wide factor row per customer across the main feature tables."""
    g = gather("uid", {
        "seg": segments.select("uid", "is_fund_user", "is_stock_user", "is_new_user"),
        "pr": returns.select("uid", "profit_ratio"),
        "dd": drawdown.select("uid", "max_retracement"),
        "hp": holding.groupBy("uid").agg(F.avg("holdday_avg").alias("holdday_avg")),
        "wp": weekly_at_d.select("uid", "stock_position"),
        "rk": risk.select("uid", "risk_score", "score"),
        "pn": propensity_new.select("uid", "score"),
        "pe": propensity_existing.select("uid", "score"),
    })
    return g.select(
        "uid",
        *[F.coalesce(F.col(f"seg.{c}"), F.lit(0)).cast("int").alias(c)
          for c in ("is_fund_user", "is_stock_user", "is_new_user")],
        F.col("pr.profit_ratio").alias("profit_ratio"),
        F.col("dd.max_retracement").alias("max_retracement"),
        F.col("hp.holdday_avg").alias("holdday_avg"),
        F.col("wp.stock_position").alias("stock_position"),
        F.col("rk.risk_score").alias("risk_score"), F.col("rk.score").alias("risk_total"),
        F.col("pn.score").alias("new_fund_score"), F.col("pe.score").alias("existing_fund_score"))


def best_tag_per_customer(tag_scores: DataFrame) -> DataFrame:
    """The best-scored tag of each customer; ties go to the last tag in byte order."""
    agg = tag_scores.groupBy("uid").agg(
        F.max(F.struct("score", F.col("tag_type").alias("member"))).alias("_best"),
        F.count(F.lit(1)).alias("members"))
    return agg.select("uid", F.col("_best.member").alias("member"),
                      F.col("_best.score").alias("score"), "members")


def segment_mix_report(segments: DataFrame, risk: DataFrame, returns: DataFrame,
                       drawdown: DataFrame) -> DataFrame:
    """Customer counts, mean return and mean drawdown per segment mix and risk band."""
    g = gather("uid", {
        "seg": segments.select("uid", "is_fund_user", "is_stock_user", "is_new_user"),
        "rk": risk.select("uid", "score"),
        "pr": returns.select("uid", "profit_ratio"),
        "dd": drawdown.select("uid", "max_retracement"),
    }).where(F.col("seg").isNotNull())
    band = (F.floor(F.col("rk.score") / 10) * 10).cast("int")
    rows = g.select(F.col("seg.is_fund_user").alias("is_fund_user"),
                    F.col("seg.is_stock_user").alias("is_stock_user"),
                    F.col("seg.is_new_user").alias("is_new_user"), band.alias("risk_band"),
                    F.col("pr.profit_ratio").alias("r"), F.col("dd.max_retracement").alias("d"))
    return rows.groupBy("is_fund_user", "is_stock_user", "is_new_user", "risk_band").agg(
        F.count(F.lit(1)).alias("customers"), F.count("r").alias("with_return"),
        F.avg("r").alias("avg_return"), F.avg("d").alias("avg_drawdown"))
