"""Fund recommendations and a learned purchase-propensity model.

Recommendations score each fund a customer has not bought or held by how
well its tags match the customer's tag preference: Σ tag score × the fund's
tag weight. The model learns purchase propensity from the feature tables as
of an earlier date, labelled by purchases made after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.gather import gather
from fundlens.functions.ranking import rank_min, row_number_global
from fundlens.operators.affinity import current_tags, tag_key
from fundlens.operators.catalog import client_groups, constant_rows, in_scope, listed
from fundlens.operators.fund_types import clean_fund_trades
from fundlens.params import EXCLUDED_FUND, NEW_ISSUE_CODE, PURCHASE_CODE


def matched_funds(tag_scores: DataFrame, instrument_tags: DataFrame, seen: DataFrame, as_of: date,
                  fund_type_of: DataFrame | None = None) -> DataFrame:
    """Every customer's unseen funds with a positive tag match, best first.

    Returns ``uid``, ``funds`` (score, code and fund types, ties by code) and
    ``seen`` (codes). A fund's score is the sum of tag score times tag weight,
    rounded to six places. Tag scores are dealt out by customer before they
    are expanded to funds, so the expanded rows stay where they are; a list
    holds at most all funds of the tag dimension, which is broadcast.
    """
    tags = current_tags(instrument_tags, as_of).where(
        (F.col("species_type") == "fund") & (F.col("code") != EXCLUDED_FUND)).select(
        tag_key().alias("tag_type"), F.col("code").alias("fund_code"), F.col("weight").cast("double").alias("weight"))
    if fund_type_of is None:
        tags = tags.withColumn("types", F.array().cast("array<string>"))
    else:
        types = fund_type_of.groupBy("fund_code").agg(F.collect_set("fund_type").alias("types"))
        tags = tags.join(types, "fund_code", "left")
    product = F.coalesce(F.col("score") * F.col("weight"), F.lit(0.0)).cast("decimal(28,12)")
    scored = tag_scores.select("uid", "tag_type", "score").repartition("uid").join(
        F.broadcast(tags), "tag_type").groupBy("uid", "fund_code").agg(
        F.round(F.sum(product), 6).cast("double").alias("score"), F.any_value("types").alias("types"))
    item = F.struct((-F.col("score")).alias("below"), "fund_code", "score", "types")
    lists = scored.where(F.col("score") > 0).groupBy("uid").agg(F.collect_list(item).alias("funds"))
    known = seen.groupBy("uid").agg(F.collect_set("fund_code").alias("seen"))
    joined = lists.join(known, "uid", "left").withColumn(
        "seen", F.coalesce("seen", F.array().cast("array<string>")))
    unseen = F.filter("funds", lambda f: ~F.array_contains(F.col("seen"), f["fund_code"]))
    return joined.select("uid", F.array_sort(unseen).alias("funds"), "seen").where(F.size("funds") > 0)


def fund_recommendations(tag_scores: DataFrame, instrument_tags: DataFrame, seen: DataFrame,
                         rejected: DataFrame, top_n: int, as_of: date) -> DataFrame:
    """Top ``top_n`` unseen funds per customer by tag match, rejected customers left out."""
    contactable = tag_scores.join(rejected.select("uid").distinct(), "uid", "left_anti")
    matched = matched_funds(contactable, instrument_tags, seen, as_of)
    best = matched.select("uid", F.posexplode(F.slice("funds", 1, top_n)).alias("place", "fund"))
    return best.select("uid", "fund.fund_code", "fund.score", (F.col("place") + 1).alias("rank"))


def task_recommendations(matched: DataFrame, tasks: DataFrame, segments: DataFrame) -> DataFrame:
    """Best-matching funds per live task and customer in its audience.

    A task takes up to ``recom_num_up`` funds, only of its promoted series if
    it has one, and leaves out the customers it rejects.
    """
    rejected = tasks.select("task_id", F.explode(listed("reject_client")).alias("uid")).groupBy("uid").agg(
        F.collect_set("task_id").alias("rejected_by"))
    audience = segments.select("uid", client_groups().alias("groups")).join(rejected, "uid", "left")
    rules = constant_rows(tasks.select("task_id", listed("client_scope").alias("scope"), F.col(
        "recom_num_up").cast("int").alias("most"), F.col("series_code").cast("string").alias("series")))
    task = F.col("task")
    chosen = matched.join(audience, "uid").withColumn("task", F.explode(rules)).where(
        in_scope(F.col("groups"), task["scope"])
        & ~F.coalesce(F.array_contains("rejected_by", task["task_id"]), F.lit(False)))
    fitting = F.filter("funds", lambda f: task["series"].isNull()
                       | F.coalesce(F.array_contains(f["types"], task["series"]), F.lit(False)))
    best = chosen.select(task["task_id"].alias("task_id"), "uid", F.posexplode(
        F.slice(fitting, F.lit(1), F.greatest(task["most"], F.lit(0)))).alias("place", "fund"))
    return best.select("task_id", "uid", "fund.fund_code", (F.col("place") + 1).alias("rank"), "fund.score")


BACKTEST_DEPTHS = (1, 3, 5, 10)


def recommendation_backtest(matched: DataFrame, by_holders: list[str], purchases: DataFrame) -> DataFrame:
    """Precision and recall of tag-matched and of popular funds against later purchases.

    ``by_holders`` lists all tagged funds, most held first: a dimension, sent
    along as a constant. ``purchases`` are later (uid, fund_code) pairs. Each
    customer's lists are compared in place; only sums are shuffled.
    """
    most = max(BACKTEST_DEPTHS)
    bought = purchases.groupBy("uid").agg(F.collect_set("fund_code").alias("bought"))
    popular = F.array(*map(F.lit, by_holders)) if by_holders else F.array().cast("array<string>")
    judged = matched.join(bought, "uid").select(
        F.slice(F.transform("funds", lambda f: f["fund_code"]), 1, most).alias("tag"),
        F.array_except(F.slice(popular, F.lit(1), F.size("seen") + most), "seen").alias("popular"),
        F.array_except("bought", "seen").alias("bought")).where(F.size("bought") > 0)
    cases = [(method, k) for method in ("tag", "popular") for k in BACKTEST_DEPTHS]

    def total(values: Column) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("long")

    sums = judged.agg(F.count(F.lit(1)).alias("customers"), total(F.size("bought")).alias("bought"), *[
        F.struct(total(F.size(F.slice(method, 1, k))).alias("recommended"),
                 total(F.size(F.array_intersect(F.slice(method, 1, k), "bought"))).alias("hits")).alias(f"{method}{k}")
        for method, k in cases])
    rows = F.array(*[F.struct(F.lit(method).alias("method"), F.lit(k).alias("k"), "customers",
                              F.col(f"{method}{k}.recommended").alias("recommended"),
                              F.col(f"{method}{k}.hits").alias("hits"), "bought") for method, k in cases])
    return sums.select(F.inline(rows)).withColumn(
        "precision", F.try_divide("hits", "recommended")).withColumn("recall", F.try_divide("hits", "bought"))


def on_card_scale(scored: DataFrame) -> DataFrame:
    """Give each customer the card score found at the place of its probability.

    ``scored`` has ``uid``, ``probability`` and ``card_score``. A customer with
    r customers of at least its probability gets the r-th highest card score.
    """
    ranked = rank_min(scored.withColumn("_down", -F.col("probability")), "_down", out="_first")
    ties = scored.groupBy("probability").agg((F.count(F.lit(1)) - 1).alias("_others"))
    placed = ranked.join(ties, "probability").withColumn("_place", F.col("_first") + F.col("_others"))
    card = row_number_global(scored.select("uid", "card_score"), [F.col("card_score").desc(), F.col("uid").asc()],
                             out="_place").select(F.col("_place").cast("long").alias("_place"),
                                                  F.col("card_score").alias("points"))
    return placed.join(card, "_place").select("uid", "probability", "card_score", "points")


MODEL_FEATURES = ["profit_ratio", "max_retracement", "holdday_avg", "stock_position", "net_asset",
                  "n122_ever", "n120_ever", "n122_3m", "amt122_3m", "n120_3m", "amt120_3m",
                  "deposits_7d", "visits_7d", "is_fund_user", "is_stock_user", "is_new_user"]


def model_inputs(segments, returns, drawdown, holding_days, weekly_at_d, assets, behaviour) -> DataFrame:
    """One numeric row per customer: the feature values, 0 for missing, plus presence flags."""
    g = gather("uid", {
        "seg": segments.select("uid", "is_fund_user", "is_stock_user", "is_new_user"),
        "pr": returns.select("uid", "profit_ratio"), "dd": drawdown.select("uid", "max_retracement"),
        "hp": holding_days.select("uid", "holdday_avg"), "wp": weekly_at_d.select("uid", "stock_position"),
        "asset": assets.select("uid", "net_asset"), "bf": behaviour,
    })
    source = {"is_fund_user": "seg", "is_stock_user": "seg", "is_new_user": "seg",
              "profit_ratio": "pr", "max_retracement": "dd", "holdday_avg": "hp",
              "stock_position": "wp", "net_asset": "asset"}
    cols = []
    for name in MODEL_FEATURES:
        struct = source.get(name, "bf")
        value = F.col(f"{struct}.{name}").cast("double")
        if name in ("net_asset", "amt122_3m", "amt120_3m", "deposits_7d"):
            value = F.log1p(F.greatest(value, F.lit(0.0)))
        cols.append(F.coalesce(value, F.lit(0.0)).alias(name))
    flags = [F.col(s).isNotNull().cast("double").alias(f"has_{s}") for s in ("pr", "hp", "wp", "bf")]
    return g.select("uid", *cols, *flags)


def purchase_labels(fund_trades: DataFrame, after: date, until: date) -> DataFrame:
    """1 for customers with a real purchase or subscription in ``(after, until]``."""
    trades = clean_fund_trades(fund_trades, until).where(
        F.col("business_code").isin(NEW_ISSUE_CODE, PURCHASE_CODE) & (F.col("app_amt") > 10)
        & (F.col("occur_date") > F.lit(after)))
    return trades.select(F.col("cust_no").alias("uid")).distinct().withColumn("label", F.lit(1.0))


def train_propensity_model(inputs: DataFrame, labels: DataFrame, seed: int = 7):
    """Fit a logistic regression on (inputs, labels); returns (model, held-out AUC).

    Customers are split by a hash of uid, so the split is stable across reruns.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = inputs.join(labels, "uid", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    data = data.withColumn("_fold", F.abs(F.xxhash64("uid", F.lit(seed))) % 5)
    train, test = data.where(F.col("_fold") != 0), data.where(F.col("_fold") == 0)
    features = [c for c in inputs.columns if c != "uid"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator().evaluate(model.transform(test)) if test.head(1) else None
    return model, auc


def score_propensity(model, inputs: DataFrame) -> DataFrame:
    """Purchase probability per customer."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(inputs)
    return scored.select("uid", vector_to_array("probability")[1].alias("propensity"))
