"""Purchase-propensity scorecards.

``behaviour_features`` turns orders, transfers and fund-page visits into raw
counts and sums per customer. A scorecard adds up points per component; the
bands of each component are data (``Card``), with four shipped cards: new
issues, funds on sale, and the older version of each.

A customer with no row in a feature's table gets no points for it (NULL),
while a present row whose value is NULL takes the component's ``else`` band.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.bands import POINTS, banded, lookup
from fundlens.functions.gather import gather
from fundlens.functions.numeric import round_half_away
from fundlens.operators.affinity import current_tags
from fundlens.operators.fund_types import clean_fund_trades
from fundlens.params import (DEPOSIT_REQUEST, EXCLUDED_FUND, FUND_CATEGORY_TAG,
                             FUND_PAGE_CATEGORY, NEW_ISSUE_CODE, PURCHASE_CODE,
                             REDEMPTION_CODES, TRANSFER_SUCCESS)
from fundlens.sources.tables import (active_individual, between,
                                     parse_yyyymmdd, trim_cols)


def _present_count(flag: Column) -> Column:
    total = F.sum(flag.cast("long"))
    return F.when(total > 0, total)


def behaviour_features(fund_trades: DataFrame, bank_transfers: DataFrame, app_clicks: DataFrame,
                       as_of: date, three_months_ago: date, days_14_ago: date,
                       days_7_ago: date) -> DataFrame:
    """Order counts and amounts, redemptions, deposits and fund-page visits.

    A column is NULL when the customer has no row in that column's subset,
    never 0 for absence. The three sources are filtered, stacked and reduced
    by one aggregate on uid.
    """
    trades = clean_fund_trades(fund_trades, as_of)
    code, amt = F.col("business_code"), F.col("app_amt")
    big = amt > 10
    in_3m = between("occur_date", three_months_ago, as_of) & between("etl_dt", three_months_ago, as_of)
    in_14d = between("occur_date", days_14_ago, as_of) & between("etl_dt", days_14_ago, as_of)
    money_null = F.lit(None).cast("decimal(18,2)")
    int_null = F.lit(None).cast("int")
    t = trades.select(
        F.col("cust_no").alias("uid"),
        (code == PURCHASE_CODE) & big, (code == NEW_ISSUE_CODE) & big,
        (code == PURCHASE_CODE).cast("int"),
        (code == NEW_ISSUE_CODE) & big & in_3m,
        F.when((code == NEW_ISSUE_CODE) & big & in_3m, amt),
        (code == PURCHASE_CODE) & big & in_3m,
        F.when((code == PURCHASE_CODE) & big & in_3m, amt),
        F.when(code.isin(*REDEMPTION_CODES) & in_14d, 1),
        money_null, int_null, int_null, int_null).toDF(*_BEHAVIOUR_STACK)

    transfers = trim_cols(bank_transfers, "cust_no", "request_type", "return_info")
    transfers = transfers.where(
        (F.col("request_type") == DEPOSIT_REQUEST) & (F.col("return_info") == TRANSFER_SUCCESS)
        & between(parse_yyyymmdd("request_date"), days_7_ago, as_of)
        & between("etl_dt", days_7_ago, as_of)).dropDuplicates(["trf_no"])
    b = transfers.select(
        F.col("cust_no").alias("uid"), *[F.lit(None).cast(t_) for t_ in _TRADE_TYPES],
        F.col("occur_bal"), F.lit(1), int_null, int_null).toDF(*_BEHAVIOUR_STACK)

    clicks = app_clicks.where(F.col("cust_no").isNotNull() & between("ds", days_7_ago, as_of))
    clicks = trim_cols(clicks, "cust_no", "category").where(
        F.col("category") == FUND_PAGE_CATEGORY).dropDuplicates(["click_id"])
    c = clicks.select(
        F.col("cust_no").alias("uid"), *[F.lit(None).cast(t_) for t_ in _TRADE_TYPES],
        money_null, int_null, F.lit(1), F.col("event_time").isNotNull().cast("int"),
    ).toDF(*_BEHAVIOUR_STACK)

    stacked = t.unionByName(b).unionByName(c)
    return stacked.groupBy("uid").agg(
        _present_count(F.col("c122")).alias("n122_ever"),
        _present_count(F.col("c120")).alias("n120_ever"),
        F.max("a122").alias("any122"),
        _present_count(F.col("c120_3m")).alias("n120_3m"),
        F.sum("amt120_3m").cast("decimal(18,2)").alias("amt120_3m"),
        _present_count(F.col("c122_3m")).alias("n122_3m"),
        F.sum("amt122_3m").cast("decimal(18,2)").alias("amt122_3m"),
        F.max("redeem").cast("int").alias("redeem_14d"),
        F.when(F.max("dep_any") == 1, F.sum("dep")).cast("decimal(18,2)").alias("deposits_7d"),
        F.when(F.max("visit_any") == 1, F.sum("visit")).cast("long").alias("visits_7d"))


_BEHAVIOUR_STACK = ["uid", "c122", "c120", "a122", "c120_3m", "amt120_3m", "c122_3m",
                    "amt122_3m", "redeem", "dep", "dep_any", "visit_any", "visit"]
_TRADE_TYPES = ["boolean", "boolean", "int", "boolean", "decimal(18,2)", "boolean",
                "decimal(18,2)", "int"]


# Education labels as stored: master, bachelor, college, doctor, then schools.
MASTER, BACHELOR, COLLEGE, DOCTOR = "硕士", "学士", "大专", "博士"
SCHOOL = ("高中", "中专", "初中及以下")

# Profession code lists (2-digit codes); any other code scores 0.
PROFESSIONS_A = [(["10"], 1.8), (["26"], 0.8), (["28", "27", "14", "98", "17"], 0.5),
                 (["12", "32", "16", "29"], 0.3), (["15", "11", "01", "23", "02"], 0.2),
                 (["03", "04", "05", "06", "07", "09", "13", "99"], 0.1)]
PROFESSIONS_B = [(["29", "10", "08"], 1), (["16", "12", "27", "14", "24", "32", "13"], 0.4),
                 (["11", "23", "17", "01"], 0.3), (["15", "98", "28", "02"], 0.2),
                 (["03", "04", "05", "06", "07", "09", "99"], 0.1)]
PROFESSIONS_C = [(["10"], 1), (["17"], 0.7), (["28"], 0.5),
                 (["29", "11", "24", "98", "16", "15"], 0.3),
                 (["12", "01", "14", "08", "99", "09"], 0.2),
                 (["23", "02", "03", "04", "05", "06", "07"], 0.1)]

# Fund category tags counted as equity exposure by the older new-issue card,
# and the fragments that mark equity-class categories.
EQUITY_CATEGORIES = ("偏股混合型基金", "增强指数型基金", "平衡混合型基金", "普通股票型基金", "被动指数型基金")
EQUITY_FRAGMENTS = ("权益类", "QDII基金", "创新封闭式基金")


def _b(ops_bounds, pts):
    return list(zip([o for o, _ in ops_bounds], [b for _, b in ops_bounds], pts))


COUNT_CUTS = [(">=", 10), (">=", 5), (">=", 2), ("=", 1)]
NFS_CUTS = [(">=", 10), (">=", 5), (">=", 2)]
AMOUNT_CUTS = [(">=", 500000), (">=", 100000), (">=", 2000)]
TENURE_CUTS = [(">=", 1095), (">=", 365), (">=", 90), (">=", 30)]
POSITION_CUTS = [(">=", 70), (">=", 40), (">", 0)]
ASSET_CUTS = [(">=", 1000000), (">=", 500000), (">=", 200000), (">=", 50000), (">=", 10000), (">=", 0)]
DEPOSIT_CUTS = [(">=", 500000), (">=", 200000), (">", 0), ("=", 0)]
RETURN_CUTS = [(">=", 40), (">=", 20), (">=", -10)]
DRAWDOWN_CUTS = [(">=", 20), (">=", 10), (">", 0)]
HOLDING_CUTS = [(">=", 180), (">=", 90), (">=", 60)]
VISIT_CUTS = [(">=", 10), (">=", 5), (">=", 2), ("=", 1)]


@dataclass(frozen=True)
class Card:
    """Points of one scorecard. Each band list is ``(op, bound, points)``;
    a trailing ``else`` value follows where the component has one."""

    name: str
    components: tuple[str, ...]
    education: tuple  # points for master, bachelor, college, doctor, school, other
    professions: list
    tenure: tuple     # points for the four tenure cuts, then else
    risk: tuple       # points for C5, C4, C3, else
    order_count: str | None = None      # behaviour column counted by hfscore
    hf_points: tuple | None = None      # four count cuts, then else
    amount_col: str | None = None
    amount_points: tuple | None = None  # three cuts, then else
    nfs_points: tuple | None = None     # three cuts, then else
    rds_points: float = 0.0
    position: tuple = ()                # three cuts, then else
    assets: list = field(default_factory=list)
    deposits: tuple = ()                # four cuts, no else
    returns: tuple = ()                 # three cuts, then else
    drawdown: list = field(default_factory=list)
    drawdown_else: float | None = None
    holding: tuple = ()                 # three cuts, then else
    visits: tuple | None = None         # four cuts, no else
    category_holding: tuple | None = None  # equity, other


NEW_FUND = Card(
    name="new",
    components=("eduscore", "pfscore", "tagescore", "hfscore", "rds", "assets", "bnks", "ps",
                "rs", "fs", "hs", "risks", "nfs", "amts", "vts"),
    education=(0.3, 0.2, 0.2, 0.1, 0.1, 0), professions=PROFESSIONS_A,
    tenure=(0.1, 0.2, 0.7, 0.9, 1.2), risk=(0.3, 0.1, 0.1, 0),
    order_count="n120_3m", hf_points=(4, 3, 2.5, 1.8, 0.9),
    amount_col="amt120_3m", amount_points=(2.8, 2.5, 2, 1),
    nfs_points=(3, 2.5, 1.8, 1.5), rds_points=2.5, position=(0.1, 0.45, 0.9, 0.5),
    assets=_b(ASSET_CUTS, (0.9, 0.8, 0.5, 0.3, 0.15, 0.1)),
    deposits=(1.8, 1.6, 0.7, 0), returns=(0.2, 0.3, 0.35, 0),
    drawdown=_b(DRAWDOWN_CUTS, (0.15, 0.25, 0.5)), drawdown_else=0.25,
    holding=(0.15, 0.4, 0.4, 0.3), visits=(1, 1.5, 1.2, 0.8))

EXISTING_FUND = Card(
    name="existing",
    components=NEW_FUND.components,
    education=(0.4, 0.2, 0.2, 0.2, 0.1, 0), professions=PROFESSIONS_B,
    tenure=(0.1, 0.3, 0.4, 1, 1.5), risk=(0.3, 0.1, 0.1, 0),
    order_count="n122_3m", hf_points=(3, 2.5, 2, 1.5, 0.8),
    amount_col="amt122_3m", amount_points=(2.7, 2.2, 1.8, 1.2),
    nfs_points=(1, 0.6, 0.5, 0.3), rds_points=1.8, position=(0.1, 0.3, 0.5, 0.3),
    assets=_b(ASSET_CUTS, (0.4, 0.3, 0.3, 0.2, 0.2, 0.1)),
    deposits=(1.2, 1, 0.4, 0), returns=(0.1, 0.2, 0.3, 0),
    drawdown=_b(DRAWDOWN_CUTS, (0.1, 0.2, 0.3)), drawdown_else=0.2,
    holding=(0.1, 0.2, 0.2, 0.2), visits=(2.6, 2.4, 2.2, 1.5))

NEW_FUND_LEGACY = Card(
    name="new_legacy",
    components=("eduscore", "pfscore", "tagescore", "risks", "hfscore", "rds", "ps", "assets",
                "bnks", "rs", "fs", "hs"),
    education=(0.4, 0.3, 0.2, 0.1, 0.1, 0), professions=PROFESSIONS_C,
    tenure=(0.1, 0.2, 0.6, 0.7, 0.9), risk=(0.5, 0.3, 0.2, 0),
    rds_points=1.5, position=(0.1, 0.4, 0.8, 0.1),
    assets=[(">=", 1000000, 0.9), (">=", 500000, 0.6), (">=", 200000, 0.4), (">=", 50000, 0.2),
            (">=", 10000, 0.1), (">", 0, 0), ("=", 0, 0.1)],
    deposits=(1.5, 1.2, 0.6, 0.1), returns=(0.2, 0.3, 0.4, 0.1),
    drawdown=[(">=", 20, 0.1), (">=", 0, 0.2)], drawdown_else=None,
    holding=(0.1, 0.3, 0.4, 0.3), category_holding=(1.8, 0.6))

EXISTING_FUND_LEGACY = Card(
    name="existing_legacy",
    components=("eduscore", "pfscore", "tagescore", "risks", "hfscore", "nfs", "rds", "ps",
                "assets", "bnks", "rs", "fs", "hs"),
    education=EXISTING_FUND.education, professions=PROFESSIONS_B,
    tenure=EXISTING_FUND.tenure, risk=EXISTING_FUND.risk,
    order_count="n122_3m", hf_points=(3, 2.5, 2, 1.5, 1.2),
    nfs_points=(1.3, 0.6, 0.5, 0.3), rds_points=1.5, position=EXISTING_FUND.position,
    assets=EXISTING_FUND.assets, deposits=EXISTING_FUND.deposits, returns=EXISTING_FUND.returns,
    drawdown=EXISTING_FUND.drawdown, drawdown_else=EXISTING_FUND.drawdown_else,
    holding=EXISTING_FUND.holding)


def assets_on(cust_assets: DataFrame, as_of: date) -> DataFrame:
    """Net assets per customer on D: asset_jz + net_asset_rz, summed over its rows."""
    rows = cust_assets.where((F.col("occur_date") == F.lit(as_of)) & (F.col("etl_dt") == F.lit(as_of)))
    rows = trim_cols(rows, "cust_no").dropDuplicates()
    return rows.groupBy(F.col("cust_no").alias("uid")).agg(
        F.sum(F.col("asset_jz") + F.col("net_asset_rz")).alias("net_asset"))


def customer_holding_days(spells: DataFrame) -> DataFrame:
    """Mean spell length over all of a customer's spells (2 places)."""
    return spells.groupBy("uid").agg(round_half_away(F.avg("holdday"), 2).alias("holdday_avg"))


def category_holders(fund_holdings: DataFrame, instrument_tags: DataFrame, as_of: date) -> DataFrame:
    """Customers who held a category-tagged fund up to D, and whether any is equity-class."""
    rows = fund_holdings.where((F.col("etl_dt") <= F.lit(as_of)) & (F.col("stock_balance") > 10))
    rows = trim_cols(rows, "cust_no", "fund_code").where(F.col("fund_code") != EXCLUDED_FUND)
    held = rows.select(F.col("cust_no").alias("uid"), F.col("fund_code").alias("code")).distinct()
    tags = current_tags(instrument_tags, as_of).where(
        (F.col("species_type") == "fund") & (F.col("tag_type") == FUND_CATEGORY_TAG)).select(
        "code", "tag_value").distinct()
    joined = held.join(F.broadcast(tags), "code")
    equity = F.col("tag_value").isin(*EQUITY_CATEGORIES)
    for frag in EQUITY_FRAGMENTS:
        equity = equity | F.col("tag_value").contains(frag)
    return joined.groupBy("uid").agg(F.bool_or(F.coalesce(equity, F.lit(False))).alias("equity"))


def card_population(card: Card, info: DataFrame, segments: DataFrame) -> Column:
    """Eligibility of a gathered row (``info`` and ``segments`` structs)."""
    base = (F.col("info").isNotNull() & active_individual("info.cust_status", "info.is_org")
            & (F.col("info.max_net_asset") > 0))
    seg = F.col("seg")
    if card.name in ("new", "existing"):
        return (base & F.col("info.risk_tolerance").isin("C3", "C4", "C5")
                & ((seg["is_fund_user"].isin(1, 2)) | (seg["is_stock_user"] == 1)
                   | (seg["is_new_user"] == 1)))
    if card.name == "existing_legacy":
        return base & (seg["is_fund_user"] == 1)
    return base


def _with_else(cuts, pts):
    return _b(cuts, pts[:-1]), pts[-1]


def components(card: Card, as_of: date) -> dict[str, Column]:
    """Point expressions of the card over the gathered feature structs."""
    info, bf = F.col("info"), F.col("bf")
    e = card.education
    edu = lookup(info["education_level"],
                 [([MASTER], e[0]), ([BACHELOR], e[1]), ([COLLEGE], e[2]), ([DOCTOR], e[3]),
                  (list(SCHOOL), e[4])], otherwise=e[5])
    prof = lookup(info["profession"], card.professions, otherwise=0)
    tenure_days = F.datediff(F.lit(as_of), parse_yyyymmdd(info["open_date"]))
    bands, other = _with_else(TENURE_CUTS, card.tenure)
    tenure = banded(tenure_days, bands, otherwise=other)
    r = card.risk
    risks = lookup(info["risk_tolerance"], [(["C5"], r[0]), (["C4"], r[1]), (["C3"], r[2])],
                   otherwise=r[3])
    out = {"eduscore": edu, "pfscore": prof, "tagescore": tenure, "risks": risks}

    buyer = bf.isNotNull() & (bf["n122_ever"] > 0)
    if card.category_holding is not None:
        ch = F.col("cat")
        out["hfscore"] = F.when(ch.isNotNull(), F.when(ch["equity"], F.lit(card.category_holding[0]))
                                .otherwise(F.lit(card.category_holding[1]))).cast(POINTS)
    else:
        bands, other = _with_else(COUNT_CUTS, card.hf_points)
        out["hfscore"] = banded(bf[card.order_count], bands, otherwise=other, present=buyer)
    if card.amount_points is not None:
        bands, other = _with_else(AMOUNT_CUTS, card.amount_points)
        out["amts"] = banded(bf[card.amount_col], bands, otherwise=other, present=buyer)
    if card.nfs_points is not None:
        subscriber = bf.isNotNull() & (bf["n120_ever"] > 0) & (bf["any122"] == 0)
        bands, other = _with_else(NFS_CUTS, card.nfs_points)
        out["nfs"] = banded(bf["n120_ever"], bands, otherwise=other, present=subscriber)
    out["rds"] = F.when(bf.isNotNull() & (bf["redeem_14d"] == 1), F.lit(card.rds_points)).cast(POINTS)
    bands, other = _with_else(POSITION_CUTS, card.position)
    out["ps"] = banded(F.col("wp.stock_position"), bands, otherwise=other,
                       present=F.col("wp").isNotNull())
    out["assets"] = banded(F.col("asset.net_asset"), card.assets, present=F.col("asset").isNotNull())
    out["bnks"] = banded(bf["deposits_7d"], _b(DEPOSIT_CUTS, card.deposits), present=bf.isNotNull())
    bands, other = _with_else(RETURN_CUTS, card.returns)
    out["rs"] = banded(F.col("pr.profit_ratio"), bands, otherwise=other, present=F.col("pr").isNotNull())
    out["fs"] = banded(F.col("dd.max_retracement"), card.drawdown, otherwise=card.drawdown_else,
                       present=F.col("dd").isNotNull())
    bands, other = _with_else(HOLDING_CUTS, card.holding)
    out["hs"] = banded(F.col("hp.holdday_avg"), bands, otherwise=other, present=F.col("hp").isNotNull())
    if card.visits is not None:
        out["vts"] = banded(bf["visits_7d"], _b(VISIT_CUTS, card.visits), present=bf.isNotNull())
    return {name: out[name].cast(POINTS) for name in card.components}


def propensity(card: Card, info: DataFrame, segments: DataFrame, behaviour: DataFrame,
               weekly_at_d: DataFrame, assets: DataFrame, returns: DataFrame,
               drawdown: DataFrame, holding_days: DataFrame, as_of: date,
               category: DataFrame | None = None, with_init_date: bool = True) -> DataFrame:
    """Score every eligible customer with ``card``: the decimal sum of its components.

    All per-customer inputs are gathered in one aggregate on uid (no chain
    of joins), then the card's band expressions run row by row.
    """
    tables = {
        "info": info.select(F.col("cust_no").alias("uid"), "cust_status", "is_org",
                            "max_net_asset", "risk_tolerance", "education_level",
                            "profession", "open_date"),
        "seg": segments.select("uid", "is_fund_user", "is_stock_user", "is_new_user"),
        "bf": behaviour,
        "wp": weekly_at_d.select("uid", "stock_position"),
        "asset": assets.select("uid", "net_asset"),
        "pr": returns.select("uid", "profit_ratio"),
        "dd": drawdown.select("uid", "max_retracement"),
        "hp": holding_days.select("uid", "holdday_avg"),
    }
    if card.category_holding is not None:
        tables["cat"] = category.select("uid", "equity")
    gathered = gather("uid", tables).where(card_population(card, info, segments))
    comps = components(card, as_of)
    total = None
    for col in comps.values():
        term = F.coalesce(col, F.lit(0).cast(POINTS))
        total = term if total is None else total + term
    cols = [F.col("uid"), total.cast(POINTS).alias("score")]
    cols += [col.alias(name) for name, col in comps.items()]
    if with_init_date:
        cols.append(F.lit(as_of).alias("init_date"))
    return gathered.select(*cols)


def band_report(cards: dict[str, tuple[Card, DataFrame]]) -> DataFrame:
    """How many customers get each point value, per card and component.

    ``cards`` maps the card label to the card and its scored table. Each
    table is unpivoted to (component, points) and counted; shares are within
    the card and component.
    """
    parts = None
    for label, (card, scored) in cards.items():
        names = ["score", *card.components]
        long = scored.select(
            F.lit(label).alias("card"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("component"),
                                         F.col(n).cast(POINTS).alias("points")) for n in names]))
            .alias("_c")).select("card", "_c.component", "_c.points")
        parts = long if parts is None else parts.unionByName(long)
    counts = parts.groupBy("card", "component", "points").agg(F.count(F.lit(1)).alias("customers"))
    from pyspark.sql import Window
    per_component = Window.partitionBy("card", "component")
    return counts.select("card", "component", "points", "customers",
                         (F.col("customers") / F.sum("customers").over(per_component)).alias("share"))


def score_band_outcomes(scored: DataFrame, buyers: DataFrame, card: str) -> DataFrame:
    """Customers and later buyers per whole-point score band of one card."""
    joined = scored.select("uid", F.floor("score").cast("int").alias("score_band")).join(
        buyers.select("uid", F.lit(1).alias("_bought")), "uid", "left")
    return joined.groupBy("score_band").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_bought").alias("buyers")).select(
        F.lit(card).alias("card"), "score_band", "customers", "buyers",
        (F.col("buyers") / F.col("customers")).alias("buy_rate"))


def later_buyers(fund_trades: DataFrame, code: str, after: date, until: date) -> DataFrame:
    """Customers with an order of ``code`` (amount > 10) in ``(after, until]``."""
    rows = clean_fund_trades(fund_trades, until).where(
        (F.col("business_code") == code) & (F.col("app_amt") > 10) & (F.col("occur_date") > F.lit(after)))
    return rows.select(F.col("cust_no").alias("uid")).distinct()
