"""Fund recommendations learned from what customers with similar funds own.

Alternating least squares gives every customer and every fund a short vector
of factors; their product ranks the funds a customer does not own yet. The
fund side has a fixed size, so its factors go to every task, while customers
stay distributed and never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.ranking import row_number_global

FACTORS = 16
BLOCK = 1000   # customers scored against all funds at a time


def recommend_from_holders(pairs: DataFrame, top_n: int = 10, seed: int = 7) -> DataFrame:
    """The ``top_n`` unowned funds that suit each customer best: ``uid``, ``fund_code``, ``rank``, ``score``.

    ``pairs`` are distinct owned (uid, fund_code) pairs. A customer with fewer
    unowned funds gets them all; without pairs there are no rows.
    """
    schema = "uid string, fund_code string, rank int, score double"
    customers = row_number_global(pairs.select("uid").distinct(), ["uid"], out="customer")
    codes = [r[0] for r in pairs.select("fund_code").distinct().orderBy("fund_code").collect()]
    if not codes:
        return pairs.sparkSession.createDataFrame([], schema)
    funds = pairs.sparkSession.createDataFrame(list(enumerate(codes)), "fund int, fund_code string")
    owned = pairs.join(funds, "fund_code").join(customers, "uid").select(
        "uid", "customer", "fund", F.lit(1.0).alias("owns"))
    model = ALS(rank=FACTORS, maxIter=10, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=seed,
                userCol="customer", itemCol="fund", ratingCol="owns").fit(owned)
    factors = np.zeros((len(codes), FACTORS))
    for row in model.itemFactors.collect():
        factors[row["id"]] = row["features"]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (rows.iloc[i:i + BLOCK] for rows in batches for i in range(0, len(rows), BLOCK)):
            scores = np.stack(batch["features"].to_numpy()).astype(float) @ factors.T
            made = []
            for uid, has, score in zip(batch["uid"], batch["funds"], scores, strict=True):
                score[has] = -np.inf
                order = np.argsort(-score, kind="stable")[:min(top_n, len(codes) - len(has))]
                made.append(pd.DataFrame({"uid": uid, "fund_code": [codes[i] for i in order],
                                          "rank": np.arange(1, len(order) + 1), "score": score[order]}))
            yield pd.concat(made)

    lists = owned.groupBy("uid", "customer").agg(F.collect_list("fund").alias("funds"))
    return lists.join(model.userFactors.withColumnRenamed("id", "customer"), "customer").select(
        "uid", "funds", "features").mapInPandas(best, schema)


def holdout_recall(before: DataFrame, after: DataFrame, top_n: int = 10) -> float | None:
    """Share of later pairs that recommendations learned from the earlier ones alone contain.

    Counts pairs in ``after`` and not in ``before`` whose customer and fund
    ``before`` knows; None without such pairs.
    """
    new = after.join(before, ["uid", "fund_code"], "left_anti").join(
        before.select("uid").distinct(), "uid", "left_semi").join(
        before.select("fund_code").distinct(), "fund_code", "left_semi")
    found = recommend_from_holders(before, top_n).select("uid", "fund_code", F.lit(1).alias("hit"))
    return new.join(found, ["uid", "fund_code"], "left").agg(F.count("hit") / F.count(F.lit(1))).first()[0] \
        if new.head(1) else None
