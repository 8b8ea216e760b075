"""Instrument and tag preference of each customer.

A customer's preference for a fund or a share comes from its weight in what
the customer held on the as-of date, decayed by the days since it was last
held within 100 days. Tag preference spreads those scores over the tags of
each instrument, weighted by tag weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.ranking import row_number_global
from fundlens.params import EXCLUDED_FUND
from fundlens.sources.tables import between, latest_version, trim_cols

# Broad-market index and earnings-forecast stock tags that say nothing about a
# customer's taste; they are left out of stock tag preference.
STOP_TAGS = ("上证指数", "中证1000", "中证800", "创业板综", "沪深300", "国企一带一路",
             "预亏预减", "预盈预增", "500SNLV", "中证500")
# The older, shorter stop list: three broad index tags.
LEGACY_STOP_TAGS = ("上证指数", "中证1000", "中证800")


def _decay(diff: Column) -> Column:
    return F.lit(1.0) - diff.cast("double") / 100.0


def _share(value: str, total: str) -> Column:
    return F.when(F.col(total) == 0, F.lit(0.0)).otherwise(
        F.col(value).cast("double") / F.col(total).cast("double"))


def _held_funds(fund_holdings: DataFrame, as_of: date, lo: date) -> DataFrame:
    """Per (customer, fund) held in ``[lo, as_of]``: last held day and value on D.

    Rows are partitioned once by (customer, fund): removing repeats and the
    per-fund aggregate share that shuffle, and a pair holds at most one row
    per snapshot day, so no task gets a customer's whole history.
    """
    rows = fund_holdings.where(between("etl_dt", lo, as_of) & between("occur_date", lo, as_of))
    rows = trim_cols(rows, "cust_no", "fund_code").where(F.col("fund_code") != EXCLUDED_FUND)
    rows = rows.repartition("cust_no", "fund_code").dropDuplicates()
    on_d = (F.col("occur_date") == F.lit(as_of)) & (F.col("etl_dt") == F.lit(as_of))
    pairs = rows.groupBy(F.col("cust_no").alias("uid"), "fund_code").agg(
        F.max("occur_date").alias("_last"),
        F.coalesce(F.sum(F.when(on_d, F.col("stock_asset"))), F.lit(0)).alias("_value"))
    by_customer = Window.partitionBy("uid")
    return pairs.select(
        "uid", "fund_code", F.datediff(F.lit(as_of), F.col("_last")).alias("_diff"),
        "_value", F.sum("_value").over(by_customer).alias("_total"))


def fund_affinity(fund_holdings: DataFrame, as_of: date, lo: date) -> DataFrame:
    """Share of the customer's fund value on D, decayed by days since last held.

    A fund not held on D has value 0 and so scores 0.
    """
    pairs = _held_funds(fund_holdings, as_of, lo)
    return pairs.select("uid", "fund_code",
                        (_share("_value", "_total") * _decay(F.col("_diff"))).alias("score"),
                        F.lit(as_of).alias("init_date"))


def fund_affinity_legacy(fund_holdings: DataFrame, as_of: date, lo: date) -> DataFrame:
    """Older fund score ``3·(1 + share)·decay``, a floor for funds sold within 100 days."""
    pairs = _held_funds(fund_holdings, as_of, lo)
    return pairs.select(
        "uid", "fund_code",
        (F.lit(3.0) * (F.lit(1.0) + _share("_value", "_total")) * _decay(F.col("_diff")))
        .alias("score"), F.lit(as_of).alias("init_date"))


def _stock_rows(stock_holdings: DataFrame, as_of: date, lo: date) -> DataFrame:
    rows = stock_holdings.where(between("etl_dt", lo, as_of) & between("occur_date", lo, as_of))
    rows = trim_cols(rows, "cuid", "cust_no", "sec_code", "sec_type")
    return rows.repartition("cust_no", "sec_code").dropDuplicates()


def _asset_on(cust_assets: DataFrame, as_of: date) -> DataFrame:
    """Total assets per customer on D (asset_jz + asset_rz, NULL terms as 0).

    A customer may have several asset rows for one day; they are summed.
    """
    rows = cust_assets.where((F.col("occur_date") == F.lit(as_of)) & (F.col("etl_dt") == F.lit(as_of)))
    rows = trim_cols(rows, "cust_no").dropDuplicates()
    return rows.groupBy(F.col("cust_no").alias("uid")).agg(
        F.sum(F.coalesce("asset_jz", F.lit(0)) + F.coalesce("asset_rz", F.lit(0))).alias("_asset"))


def stock_affinity(stock_holdings: DataFrame, cust_assets: DataFrame, as_of: date,
                   lo: date) -> DataFrame:
    """Weight of a share in the customer's total assets on D, decayed by days
    since last held; NULL when the customer has no asset row on D."""
    rows = _stock_rows(stock_holdings, as_of, lo)
    held = F.col("sec_type").isin("66", "67") & (F.col("occur_date") > F.lit(lo))
    on_d = (F.col("occur_date") == F.lit(as_of)) & (F.col("etl_dt") == F.lit(as_of))
    pairs = rows.groupBy(F.col("cust_no").alias("uid"), F.col("sec_code").alias("stock_code")).agg(
        F.max(F.when(held, F.col("occur_date"))).alias("_last"),
        F.coalesce(F.sum(F.when(on_d, F.col("stock_asset"))), F.lit(0)).alias("_value"))
    pairs = pairs.where(F.col("_last").isNotNull())
    joined = pairs.join(_asset_on(cust_assets, as_of), "uid", "left")
    ratio = F.when(F.col("_asset") == 0, F.lit(0.0)).otherwise(
        F.col("_value").cast("double") / F.col("_asset").cast("double"))
    diff = F.datediff(F.lit(as_of), F.col("_last"))
    return joined.select(
        "uid", "stock_code",
        (F.lit(3.0) * (F.lit(1.0) + ratio) * _decay(diff)).alias("score"),
        F.lit(as_of).alias("init_date"))


def stock_affinity_legacy(stock_holdings: DataFrame, as_of: date, lo: date) -> DataFrame:
    """Older stock score: share of the customer's stock value on D, inclusive window."""
    rows = _stock_rows(stock_holdings, as_of, lo).where(F.col("sec_type").isin("66", "67"))
    on_d = (F.col("occur_date") == F.lit(as_of)) & (F.col("etl_dt") == F.lit(as_of))
    pairs = rows.groupBy(F.col("cust_no").alias("uid"), F.col("sec_code").alias("stock_code")).agg(
        F.max("occur_date").alias("_last"),
        F.coalesce(F.sum(F.when(on_d, F.col("stock_asset"))), F.lit(0)).alias("_value"))
    pairs = pairs.withColumn("_total", F.sum("_value").over(Window.partitionBy("uid")))
    return pairs.select(
        "uid", "stock_code",
        (F.lit(3.0) * (F.lit(1.0) + _share("_value", "_total"))
         * _decay(F.datediff(F.lit(as_of), F.col("_last")))).alias("score"),
        F.lit(as_of).alias("init_date"))


def current_tags(instrument_tags: DataFrame, as_of: date) -> DataFrame:
    """Tags of the version in force at ``as_of``, code trimmed, each row once.

    The tag dimension has a fixed size (one row per instrument and tag), so
    it is the broadcast side of every join below.
    """
    tags = latest_version(instrument_tags, "init_date", as_of)
    return trim_cols(tags, "code").dropDuplicates()


def tag_key(value: str = "tag_value", kind: str = "tag_type") -> Column:
    """``value#type``, or the bare type when the value is NULL."""
    return F.coalesce(F.concat(F.col(value), F.lit("#"), F.col(kind)), F.col(kind))


def tag_affinity(fund_scores: DataFrame, stock_scores: DataFrame, instrument_tags: DataFrame,
                 as_of: date, stop_tags: Sequence[str] | None = STOP_TAGS) -> DataFrame:
    """Σ score·weight per customer and tag over the instruments carrying the tag.

    ``stop_tags`` drops those stock tags (and stock tags without a value);
    ``None`` keeps every tag. Fund tags are always kept.
    """
    tags = current_tags(instrument_tags, as_of).select(
        "code", "species_type", "tag_type", "tag_value", "weight")
    fund_tags = tags.where(F.col("species_type") == "fund")
    stock_tags = tags.where(F.col("species_type") == "stock")
    if stop_tags is not None:
        stock_tags = stock_tags.where(F.col("tag_value").isNotNull()
                                      & ~F.col("tag_value").isin(list(stop_tags)))
    funds = fund_scores.select("uid", F.col("fund_code").alias("code"), "score").join(
        F.broadcast(fund_tags), "code")
    stocks = stock_scores.select("uid", F.col("stock_code").alias("code"), "score").join(
        F.broadcast(stock_tags), "code")
    scored = funds.unionByName(stocks)
    product = F.coalesce(F.col("score") * F.col("weight").cast("double"), F.lit(0.0))
    per_tag = scored.groupBy("uid", "tag_value", "tag_type").agg(F.sum(product.cast("decimal(28,15)")).cast("double").alias("score"))
    return per_tag.select("uid", tag_key().alias("tag_type"), "tag_value", "score",
                          F.lit(as_of).alias("init_date"))


def tag_dictionary(instrument_tags: DataFrame, as_of: date) -> DataFrame:
    """Every distinct ``value#type`` tag, numbered from 1 in byte order."""
    tags = current_tags(instrument_tags, as_of).select(tag_key().alias("tag")).distinct()
    return row_number_global(tags, ["tag"], out="position").select("tag", "position")


def fund_type_dictionary(fund_types: DataFrame, as_of: date) -> DataFrame:
    """Every fund-type code of the version in force, numbered from 1 in text order."""
    codes = latest_version(fund_types, "init_date", as_of).select(
        F.trim("fund_type").alias("fund_type")).distinct()
    return row_number_global(codes, ["fund_type"], out="position").select("fund_type", "position")


def instrument_tag_sets(instrument_tags: DataFrame, as_of: date) -> DataFrame:
    """One row per instrument: its tags as a sorted list and as a type → values map.

    Identical source rows count once; rows that only become equal after the
    code is trimmed stay as separate list items. An instrument whose tags are
    all NULL gets an empty list and an empty map.
    """
    tags = latest_version(instrument_tags, "init_date", as_of).dropDuplicates()
    tags = trim_cols(tags, "code")
    item = F.struct("tag_type", "tag_value", "weight")
    nested = tags.groupBy("code", "species_type").agg(
        F.collect_list(F.when(F.col("tag_value").isNotNull(), item)).alias("_items"))
    sorted_items = F.array_sort(
        F.col("_items"),
        lambda a, b: F.when(a["tag_type"] != b["tag_type"],
                            F.when(a["tag_type"] < b["tag_type"], -1).otherwise(1))
        .when(a["tag_value"] != b["tag_value"],
              F.when(a["tag_value"] < b["tag_value"], -1).otherwise(1))
        .when(a["weight"].isNull() & b["weight"].isNull(), 0)
        .when(a["weight"].isNull(), -1).when(b["weight"].isNull(), 1)
        .when(a["weight"] < b["weight"], -1).when(a["weight"] > b["weight"], 1)
        .otherwise(0))
    with_list = nested.select("code", "species_type", sorted_items.alias("tags"))
    kinds = F.array_distinct(F.transform("tags", lambda t: t["tag_type"]))
    values_of = F.transform(kinds, lambda k: F.array_sort(F.array_distinct(F.transform(
        F.filter("tags", lambda t: t["tag_type"] == k), lambda t: t["tag_value"]))))
    return with_list.select(
        "code", "species_type", "tags",
        F.map_from_arrays(kinds, values_of).alias("by_type"),
        F.size("tags").cast("int").alias("n_tags"))
