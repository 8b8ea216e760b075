"""Version folding, patches, paged search, key appends and keyed-set operations."""

from datetime import date

from pyspark.sql import functions as F

from fundlens.operators.keyed import accumulate_scores, evict_members, merge_attributes, ranked_slice
from fundlens.operators.tables import (append_with_keys, fold_versions, patch_rows, search_page,
                                       split_version, upsert_current)

V = "cust_no string, status string, close_date string, age int, etl_dt date"


def test_fold_keeps_earlier_values_for_blank_fields(spark):
    rows = [("c", "0", "", 30, date(2026, 1, 1)), ("c", " ", None, None, date(2026, 2, 1)),
            ("c", None, "20260301", 31, date(2026, 3, 1)), ("c", "1", "", None, date(2026, 4, 1))]
    got = fold_versions(spark.createDataFrame(rows, V), "cust_no", "etl_dt", keep_blank=["close_date"]).first()
    assert (got.status, got.close_date, got.age, got.etl_dt, got.versions) == ("1", "", 31, date(2026, 4, 1), 4)


def test_fold_does_not_depend_on_how_versions_are_split(spark):
    rows = [("c", "0", "", 30, date(2026, 1, 1)), ("c", None, "x", None, date(2026, 2, 1)),
            ("c", "2", None, 33, date(2026, 3, 1)), ("d", "0", None, 1, date(2026, 1, 5))]
    df = spark.createDataFrame(rows, V)
    whole = fold_versions(df, "cust_no", "etl_dt", keep_blank=["close_date"])
    first = fold_versions(df.where(F.col("etl_dt") < F.lit(date(2026, 2, 15))), "cust_no", "etl_dt",
                          keep_blank=["close_date"])
    later = df.where(F.col("etl_dt") >= F.lit(date(2026, 2, 15)))
    split = upsert_current(first, later, "cust_no", "etl_dt", keep_blank=["close_date"])
    assert sorted(whole.collect()) == sorted(split.select(*whole.columns).collect())


def test_patch_ignores_nulls_blanks_and_unknown_keys(spark):
    base = spark.createDataFrame([(1, "a", "x", date(2026, 1, 1)), (2, "b", "y", date(2026, 1, 1))],
                                 "id long, name string, note string, upd_date date")
    patch = spark.createDataFrame([(1, None, "z"), (2, " ", "w"), (9, "q", "q")], "id long, name string, note string")
    got = {r.id: (r.name, r.note, r.upd_date) for r in
           patch_rows(base, patch, "id", date(2026, 6, 1), blank_is_null=True).collect()}
    assert got == {1: ("a", "z", date(2026, 6, 1)), 2: ("b", "w", date(2026, 6, 1))}


def test_search_page_filters_and_pages(spark):
    rows = [(i, f"algo{i}", "1" if i == 3 else "0", date(2026, 1, i)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "id long, name string, is_del string, created date")
    page, total = search_page(df, equals={"name": "null"}, contains={"name": "algo"},
                              order=[F.col("created").desc(), F.col("id").desc()], page=2, size=2)
    assert [r.id for r in page.collect()] == [5, 4] and total.first().total == 6
    assert split_version("risk model v1.2") == ("risk model ", "v1.2")
    assert split_version("valueMatch") == ("valueMatch", None) and split_version("v2.1") == ("", "v2.1")
    none, none_total = search_page(df, contains={"name": " "}, blank_matches_nothing=True)
    assert none.count() == 0 and none_total.first().total == 0


def test_append_generates_ids_after_the_highest(spark):
    base = spark.createDataFrame([(5, "a", "t", date(2026, 1, 1))], "id long, code string, kind string, init_date date")
    new = spark.createDataFrame([(None, "c", ""), (None, "b", None)], "id long, code string, kind string")
    new = new.withColumn("init_date", F.lit(None).cast("date"))
    got = sorted((r.id, r.code, r.kind, r.init_date) for r in
                 append_with_keys(base, new, "id", date(2026, 6, 1), order=["code"], defaults={"kind": "x"}).collect())
    assert got == [(5, "a", "t", date(2026, 1, 1)), (6, "b", "x", date(2026, 6, 1)), (7, "c", "x", date(2026, 6, 1))]


def test_accumulate_sets_and_adds(spark):
    ops = spark.createDataFrame([
        ("k", "m", date(2026, 1, 1), 1, "add", 5.0), ("k", "m", date(2026, 1, 2), 2, "set", 100.0),
        ("k", "m", date(2026, 1, 3), 3, "add", 7.0), ("k", "m", date(2026, 1, 3), 4, "add", None),
        ("k", "n", date(2026, 1, 1), 5, "add", 2.0), ("k", "n", date(2026, 1, 2), 6, "add", -3.0)],
        "key string, member string, occur_date date, serial_no long, kind string, amount double")
    got = {r.member: r.score for r in accumulate_scores(ops).collect()}
    assert got == {"m": 107.0, "n": -1.0}


def test_eviction_partitions_the_input(spark):
    rows = [("u", f"t{i:02d}", float(i - 3)) for i in range(30)]
    scores = spark.createDataFrame(rows, "uid string, member string, score double")
    kept, evicted = evict_members(scores, "uid", "member", "score", (float("-inf"), 0.0), keep_top=20)
    k, e = {r.member for r in kept.collect()}, {r.member: r.reason for r in evicted.collect()}
    assert len(k) == 20 and not (k & set(e)) and len(k) + len(e) == 30
    assert sum(1 for r in e.values() if r == "score_range") == 4
    assert ranked_slice(scores, "uid", "member", "score", 0, 0).first().member == "t29"


def test_insert_only_merge_keeps_existing_fields(spark):
    base = spark.createDataFrame([("u", "a", "1"), ("u", "b", "2")], "key string, field string, value string")
    upd = spark.createDataFrame([("u", "a", "9"), ("u", "c", "3"), ("v", "a", " ")], "key string, field string, value string")
    ins = {r.key: r.attrs for r in merge_attributes(base, upd, mode="insert_only").collect()}
    ups = {r.key: r.attrs for r in merge_attributes(base, upd, mode="upsert").collect()}
    assert ins == {"u": {"a": "1", "b": "2", "c": "3"}}
    assert ups == {"u": {"a": "9", "b": "2", "c": "3"}}


def test_nest_children_lists_live_children_and_maps_by_type(spark):
    from fundlens.operators.tables import nest_children
    parent = spark.createDataFrame([(1, "p1"), (2, "p2")], "id long, name string")
    child = spark.createDataFrame([(1, "f2", "x", "0"), (1, "f1", "y", "0"), (1, "f3", "x", "1")],
                                  "id long, factor string, kind string, is_del string")
    got = {r.id: r for r in nest_children(parent, child, "id", "kind").collect()}
    assert [c.factor for c in got[1].children] == ["f1", "f2"]
    assert {k: [c.factor for c in v] for k, v in got[1].children_by_type.items()} == {"y": ["f1"], "x": ["f2"]}
    assert got[2].children == [] and got[2].children_by_type == {}


def test_ranks_ranges_lists_and_json(spark):
    from fundlens.operators.keyed import (assemble_objects, evict_listed, explode_objects,
                                          member_ranks, score_range_slice)
    scores = spark.createDataFrame([("k", "a", 3.0), ("k", "b", 1.0), ("k", "c", 2.0), ("k", "d", 2.0)],
                                   "key string, member string, score double")
    ranks = {r.member: (r.rank, r.members) for r in member_ranks(scores, "key", "member", "score").collect()}
    assert ranks == {"b": (0, 4), "c": (1, 4), "d": (2, 4), "a": (3, 4)}
    page = [r.member for r in score_range_slice(scores, "key", "member", "score", 1.5, 3.0, 1, 2).collect()]
    assert sorted(page) == ["a", "d"]
    kept, evicted = evict_listed(scores, spark.createDataFrame([("k", "a"), ("k", "z")], "key string, member string"))
    assert sorted(r.member for r in kept.collect()) == ["b", "c", "d"] and evicted.count() == 1
    objs = spark.createDataFrame([("u", '{"b": "2", "a": "1"}')], "key string, js string")
    entries = explode_objects(objs, "key", "js")
    assert sorted((r.field, r.value) for r in entries.collect()) == [("a", "1"), ("b", "2")]
    assert assemble_objects(entries, "key").first().attrs_json == '{"a":"1","b":"2"}'


def test_calendar_features_on_any_column(spark):
    from datetime import datetime

    from fundlens.functions.dates import with_calendar_features
    df = spark.createDataFrame([(datetime(2026, 3, 31, 14, 5), date(2026, 9, 13))], "ts timestamp_ntz, d date")
    row = with_calendar_features(with_calendar_features(df, "ts", date(2026, 6, 26)), "d", date(2026, 6, 26)).first()
    assert (row.ts_minus_1m, row.ts_hour, row.ts_weekday, row.ts_ymd) == (date(2026, 2, 28), 14, 2, "20260331")
    assert (row.d_prev_week_friday, row.d_last_friday, row.d_age_days) == (date(2026, 9, 4), date(2026, 9, 11), -79)
