"""Recommendations, their backtest, catalogs and the calibrated propensity, on small hand-worked rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens.operators.catalog import algorithm_inputs
from fundlens.operators.keyed import changed_attributes, merge_attributes
from fundlens.operators.recommend import matched_funds, on_card_scale, recommendation_backtest
from fundlens.operators.similar_holders import holdout_recall, recommend_from_holders
from fundlens.operators.tables import fold_versions, upsert_records
from rows import D, table

PAIRS = "uid string, fund_code string"


def test_matched_funds_and_backtest(spark):
    tags = table(spark, "instrument_tags", [
        dict(code=code, species_type="fund", tag_type="industry", tag_value=value, weight=weight, init_date=D)
        for code, value, weight in [("001 ", "a", 1.0), ("002", "a", 0.5), ("003", "b", 1.0), ("863001", "a", 9.0),
                                    ("004", "c", 1.0), ("002", "a", 0.5)]])
    scores = spark.createDataFrame([("u", "a#industry", 2.0), ("u", "b#industry", 1.0), ("v", "a#industry", 1.0),
                                    ("w", "c#industry", 0.0)], "uid string, tag_type string, score double")
    seen = spark.createDataFrame([("u", "001"), ("x", "002")], PAIRS)
    matched = matched_funds(scores, tags, seen, D)
    found = {r.uid: [(f.fund_code, f.score) for f in r.funds] for r in matched.collect()}
    assert found == {"u": [("002", 1.0), ("003", 1.0)], "v": [("001", 1.0), ("002", 0.5)]}

    later = spark.createDataFrame([("u", "003"), ("u", "001"), ("u", "003"), ("v", "004"), ("x", "001")], PAIRS)
    got = {(r.method, r.k): r for r in recommendation_backtest(matched, ["001", "004", "002", "003"], later).collect()}
    assert len(got) == 8 and {(r.customers, r.bought) for r in got.values()} == {(2, 2)}
    assert [(got["tag", k].recommended, got["tag", k].hits) for k in (1, 3)] == [(2, 0), (4, 1)]
    # u, who has seen 001, is offered 004, 002, 003; v is offered all four
    assert [(got["popular", k].recommended, got["popular", k].hits) for k in (1, 3, 5)] == [(2, 0), (6, 2), (7, 2)]
    none = recommendation_backtest(matched, ["001"], later.limit(0)).collect()
    assert len(none) == 8 and {(r.customers, r.precision, r.recall) for r in none} == {(0, None, None)}


def test_probability_takes_the_card_score_at_its_place(spark):
    rows = [("a", 0.9, Decimal("2.00")), ("b", 0.5, Decimal("4.00")), ("c", 0.5, Decimal("3.00"))]
    df = spark.createDataFrame(rows, "uid string, probability double, card_score decimal(10,2)")
    assert {r.uid: r.points for r in on_card_scale(df).collect()} == {"a": 4, "b": 2, "c": 2}


def test_changed_fields_written_over_the_cache_give_the_merged_objects(spark):
    schema = "uid string, field string, value string"
    cached = spark.createDataFrame([("a", "push", "0"), ("a", "tags", "x"), ("b", "push", "1"), ("a", "note", None)], schema)
    new = spark.createDataFrame([("a", "push", "1"), ("a", "tags", " "), ("b", "push", "1"), ("c", "push", "0"),
                                 ("a", "note", "n"), ("c", "tags", None)], schema)
    delta = changed_attributes(cached, new, "uid")
    assert {r.uid: r.fields for r in delta.collect()} == {"a": {"push": "1", "note": "n"}, "c": {"push": "0"}}
    written = merge_attributes(cached, delta.select("uid", F.explode("fields").alias("field", "value")), key="uid")
    assert sorted(written.collect()) == sorted(merge_attributes(cached, new, key="uid").collect())


def test_factors_without_a_known_column_are_reported(spark):
    segments = spark.createDataFrame([("u", 1, 0, 0), ("v", 0, 1, 0)],
                                     "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    returns = spark.createDataFrame([("u", 2.5)], "uid string, profit_ratio double")
    algorithms = table(spark, "algorithms", [
        dict(algorithm_id=1, apply_client_scope=None, algorithm_state="0"),
        dict(algorithm_id=2, apply_client_scope=" 股票客户 |x", algorithm_state="0"),
        dict(algorithm_id=3, apply_client_scope="", algorithm_state="1")])
    factors = table(spark, "factors", [
        dict(factor_id=i, algorithm_id=a, factor_type="0", factor_table=t, factor_column=c, is_del="0")
        for i, a, t, c in [(1, 1, "returns", "profit_ratio"), (2, 1, "returns", "profit_ratio"), (3, 1, "returns", "uid"),
                           (4, 2, "segments", "is_stock_user"), (5, 2, None, "x"), (6, 3, "returns", "profit_ratio")]])
    rows, unresolved = algorithm_inputs(algorithms, factors, segments, {"segments": segments, "returns": returns})
    assert {(r.algorithm_id, r.uid): r.factors for r in rows.collect()} == {
        (1, "u"): {"returns.profit_ratio": 2.5}, (1, "v"): {"returns.profit_ratio": None},
        (2, "v"): {"segments.is_stock_user": 1.0}}
    assert {(r.factor_id, r.missing) for r in unresolved.collect()} == {(3, "column"), (5, "table")}


def test_similar_holders_find_the_fund_of_their_group(spark):
    # Two groups of customers that own different funds; one fund is missing for each customer.
    pairs = [(f"{g}{i}", f"{g}-{f}") for g in "ab" for i in range(12) for f in range(6) if f != i % 6]
    owned = spark.createDataFrame(pairs, PAIRS)
    got = recommend_from_holders(owned, top_n=3).collect()
    assert not {(r.uid, r.fund_code) for r in got} & set(pairs)
    by_uid = {}
    for r in sorted(got, key=lambda r: (r.uid, r["rank"])):
        by_uid.setdefault(r.uid, []).append(r)
    assert len(by_uid) == 24
    for uid, rows in by_uid.items():
        assert [r["rank"] for r in rows] == [1, 2, 3] and rows[0].fund_code == f"{uid[0]}-{int(uid[1:]) % 6}"
        assert rows[0].score >= rows[1].score >= rows[2].score
    later = spark.createDataFrame([*pairs, ("a0", "a-0"), ("b1", "b-1"), ("new", "a-1")], PAIRS)
    assert holdout_recall(owned, later, 1) == 1.0 and holdout_recall(owned, owned) is None
    assert recommend_from_holders(owned.limit(0)).count() == 0


def test_current_records_do_not_depend_on_how_loads_are_split(spark, tmp_path):
    rows = [("c", " ", "", date(2026, 1, 1)), ("c", None, "x", date(2026, 2, 1)), ("d", "0", None, date(2026, 1, 5)),
            ("c", " ", None, date(2026, 3, 1)), ("e", "1", None, date(2026, 3, 2)), ("d", "2", "", date(2026, 9, 1))]
    versions = spark.createDataFrame(rows, "cust_no string, status string, close_date string, etl_dt date")
    path, how = str(tmp_path / "current"), dict(key="cust_no", order_col="etl_dt", keep_blank=["close_date"])
    for as_of in (date(2026, 1, 31), D, D):
        got = upsert_records(spark, path, versions, as_of, **how)
    want = fold_versions(versions.where(F.col("etl_dt") <= F.lit(D)), **how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
