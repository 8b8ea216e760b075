"""Return, drawdown, holding and position rules on hand-worked rows."""

from datetime import date

from fundlens.params import RunParams
from fundlens.plans.features import Features
from rows import D, days_before, sources, ymd


def pnl_row(cust, day, profit, begin=0, inflow=0, etl=None, sec="600000", **extra):
    r = {"cust_no": cust, "fund_acct": "A" + cust, "sec_code": sec, "occur_date": ymd(day),
         "d_begin_position": begin, "d_begin_midway_asset": 0, "d_begin_debt": 0,
         "d_asset_in": inflow, "d_asset_out": 0, "d_profit": profit, "etl_dt": etl or day}
    r.update(extra)
    return r


def features(spark, **t):
    return Features(sources(spark, **t), RunParams(as_of=D))


def test_curve_return_and_drawdown_worked_example(spark):
    # base 1000; profits +100, -220, +60; inflow 200 on day 3
    days = [days_before(3), days_before(2), days_before(1)]
    rows = [pnl_row("C1", days[0], 100, begin=1000), pnl_row("C1", days[1], -220, begin=1100),
            pnl_row("C1", days[2], 60, begin=880, inflow=200)]
    f = features(spark, security_pnl=rows)
    curve = {r.occur_date: r.profit_ratio for r in f.return_curve.collect()}
    assert [curve[d] for d in days] == [10.0, -12.0, -5.0]
    assert f.period_return.first().profit_ratio == -5.0
    assert f.max_drawdown.first().max_retracement == 20.0


def test_first_day_loss_is_no_drawdown(spark):
    rows = [pnl_row("C1", days_before(2), -100, begin=1000), pnl_row("C1", days_before(1), 50, begin=900)]
    assert features(spark, security_pnl=rows).max_drawdown.first().max_retracement == 0.0


def test_zero_divisor_gives_zero_rate(spark):
    rows = [pnl_row("C1", days_before(1), 10, begin=0, inflow=0)]
    f = features(spark, security_pnl=rows)
    assert f.daily_pnl.first().d_profit_rate == 0.0
    assert f.period_return.first().profit_ratio == 0.0


def test_late_rows_repeats_and_bad_dates(spark):
    day = days_before(5)
    on_time = pnl_row("C1 ", day, 10, begin=100)
    late = pnl_row("C1", day, 5, begin=50, etl=days_before(4), sec="600001")
    after_d = pnl_row("C1", day, 999, begin=1, etl=date(2026, 6, 30), sec="600002")
    bad = pnl_row("C1", day, 7, begin=1)
    bad["occur_date"] = 20260231
    rows = [on_time, dict(on_time), late, after_d, bad]
    daily = features(spark, security_pnl=rows).daily_pnl.orderBy("init_date").collect()
    assert [(r.cust_no, float(r.d_profit), r.init_date) for r in daily] == [
        ("C1", 10.0, day), ("C1", 5.0, days_before(4))]
    assert daily[0].d_profit_rate == 10.0


def test_holding_spell_worked_example(spark):
    def snap(day, bal):
        return {"cuid": "K1", "cust_no": "C1", "sec_code": "600000 ", "sec_type": "66",
                "stock_balance": bal, "cost_amount": bal * 10, "stock_asset": bal, "occur_date": day,
                "etl_dt": day}
    rows = [snap(date(2026, 1, 2), 100), snap(date(2026, 4, 1), 100), snap(date(2026, 4, 2), 200),
            snap(D, 200)]
    f = features(spark, stock_holdings=rows)
    spells = f.holding_spells.collect()
    assert [(s.sec_code, s.bdate, s.edate, s.holdday) for s in spells] == [
        ("600000", date(2026, 1, 2), date(2026, 4, 1), 89)]
    period = f.holding_period.first()
    assert (period.holdday_avg, period.hold_stock) == (89.0, 0)


def test_weekly_position_worked_example(spark):
    cal = [{"occur_date": d.strftime("%Y%m%d"), "year": 2026, "etl_dt": date(2026, 6, 25)}
           for d in (date(2026, 6, 22), date(2026, 6, 23), D)]
    assets = [{"cust_no": "C1", "occur_date": date(2026, 6, 22), "asset_jz": 100, "asset_rz": 0,
               "stk_gp_jz": 50, "stk_gz_jz": 0, "stk_hgt": 0, "stk_sgt": 0, "stk_rz": 0,
               "amend_amt": 0, "etl_dt": date(2026, 6, 22)},
              {"cust_no": "C1", "occur_date": date(2026, 6, 23), "asset_jz": 300, "asset_rz": 0,
               "stk_gp_jz": 30, "stk_gz_jz": 0, "stk_hgt": 0, "stk_sgt": 0, "stk_rz": 0,
               "amend_amt": 0, "etl_dt": date(2026, 6, 23)}]
    row = features(spark, cust_assets=assets, trade_calendar=cal).weekly_position.first()
    assert (row.stock_position, row.max_stk_position, row.min_stk_position) == (20.0, 50.0, 10.0)
    assert (row.start_time, row.end_time, row.init_date) == (date(2026, 6, 22), D, D)


def test_weekly_position_null_rules(spark):
    cal = [{"occur_date": "20260622", "year": 2026, "etl_dt": date(2026, 6, 25)}]
    base = {"cust_no": "C1", "occur_date": date(2026, 6, 22), "stk_gz_jz": 0, "stk_hgt": 0,
            "stk_sgt": 0, "stk_rz": 0, "amend_amt": 0, "etl_dt": date(2026, 6, 22)}
    zero_asset = dict(base, asset_jz=0, asset_rz=0, stk_gp_jz=5)
    null_stock = dict(base, asset_jz=100, asset_rz=0, stk_gp_jz=None)
    row = features(spark, cust_assets=[zero_asset, null_stock], trade_calendar=cal).weekly_position.first()
    # zero asset: position 0 with weight 0; NULL stock: no position, weight 100
    assert (row.stock_position, row.max_stk_position, row.min_stk_position) == (0.0, 0.0, 0.0)
