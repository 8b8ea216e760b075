"""Holding spells kept current night by night equal a run over all history."""

import tempfile
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fundlens.operators import spells
from fundlens.operators.performance import holding_spells
from fundlens.params import add_months
from fundlens.sources.tables import Sources
from rows import D, table

COLUMNS = ["cuid", "uid", "sec_code", "bdate", "edate", "holdday"]


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def whole_run(holdings, night):
    return spark_rows(holding_spells(holdings, add_months(night, -12), night), COLUMNS)


def test_nights_equal_full_runs_and_repeat(spark, sf0001):
    holdings, root = Sources(spark, sf0001).stock_holdings, scratch()
    nights = [date(2026, 5, 29), date(2026, 6, 12), D]
    for night in [*nights, D, nights[1]]:
        found = spells.update_spells(spark, root, holdings, night)
        assert_same_rows(spark_rows(found, COLUMNS), whole_run(holdings, night), COLUMNS)
    # The last night stopped while it wrote its state; the night after must not build on the rest.
    Path(f"{root}/{spells.STATE}/init_date={D}/_SUCCESS").unlink()
    later = D + timedelta(days=7)
    found = spells.update_spells(spark, root, holdings, later)
    assert_same_rows(spark_rows(found, COLUMNS), whole_run(holdings, later), COLUMNS)


def test_a_night_reads_only_newly_loaded_rows(spark):
    root = scratch()

    def snapshot(day, balance, code="1"):
        return {"cuid": "a", "cust_no": " c ", "sec_code": code, "sec_type": "66", "stock_balance": balance,
                "cost_amount": 5, "stock_asset": 9, "occur_date": D + timedelta(days=day), "etl_dt": D + timedelta(days=day)}

    old = [snapshot(-9, 10), snapshot(-8, 10), snapshot(-7, 20), snapshot(-9, 7, "2"), snapshot(-6, 7, "2")]
    new = [snapshot(-3, 20), snapshot(-2, 10), snapshot(-2, 10), snapshot(-1, 30), snapshot(-1, None)]
    spells.update_spells(spark, root, table(spark, "stock_holdings", old), D - timedelta(days=5))
    # Only the new rows are given; what came before is known from the state.
    found = spells.update_spells(spark, root, table(spark, "stock_holdings", new), D)
    days = sorted((r.sec_code, (r.bdate - D).days, (r.edate - D).days, r.holdday) for r in found.collect())
    assert days == [("1", -9, -8, 1), ("1", -9, -2, 7), ("1", -7, -3, 4), ("2", -9, -6, 3)]
    everything = table(spark, "stock_holdings", old + new)
    assert_same_rows(spark_rows(found, COLUMNS), whole_run(everything, D), COLUMNS)
    assert found.where(F.col("init_date") != F.lit(D)).count() == 0
