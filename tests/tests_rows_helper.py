"""Made-up P&L rows with invalid business dates and repeats, for load tests."""

from rows import table


def bad_date_rows(spark):
    base = {"cust_no": "C1 ", "fund_acct": "A", "sec_code": "600000", "d_profit": 1,
            "etl_dt": __import__("datetime").date(2026, 6, 1)}
    rows = [dict(base, occur_date=20260601), dict(base, occur_date=20260601, cust_no="C1"),
            dict(base, occur_date=20260231), dict(base, occur_date=2026061)]
    return table(spark, "security_pnl", rows), 1
