"""Declared schemas of the source tables (read with these, never inferred)."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
S, D, I, L, DBL = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "events": _struct(
        ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S), ("value", DBL), ("props", S)),
    "cust_info": _struct(
        ("cust_no", S), ("cust_status", S), ("is_org", S), ("open_date", S),
        ("close_date", S), ("education_level", S), ("profession", S),
        ("risk_tolerance", S), ("gender", S), ("age", I), ("max_net_asset", MONEY),
        ("etl_dt", D)),
    "security_pnl": _struct(
        ("cust_no", S), ("fund_acct", S), ("sec_code", S), ("occur_date", I),
        ("current_position_asset", MONEY), ("current_midway_asset", MONEY),
        ("current_debt", MONEY), ("d_begin_position", MONEY),
        ("d_begin_midway_asset", MONEY), ("d_begin_debt", MONEY),
        ("d_asset_in", MONEY), ("d_asset_out", MONEY), ("d_profit", MONEY),
        ("d_profit_rate", DBL), ("etl_dt", D)),
    "cust_assets": _struct(
        ("cust_no", S), ("occur_date", D), ("asset_jz", MONEY), ("asset_rz", MONEY),
        ("net_asset_rz", MONEY), ("fnd_jz", MONEY), ("stk_gp_jz", MONEY),
        ("stk_gz_jz", MONEY), ("ofs_asset", MONEY), ("stk_hgt", MONEY),
        ("stk_sgt", MONEY), ("stk_rz", MONEY), ("fnd_rz", MONEY),
        ("amend_amt", MONEY), ("etl_dt", D)),
    "fund_holdings": _struct(
        ("cust_no", S), ("fund_code", S), ("stock_balance", MONEY),
        ("stock_asset", MONEY), ("occur_date", D), ("etl_dt", D)),
    "stock_holdings": _struct(
        ("cuid", S), ("cust_no", S), ("sec_code", S), ("sec_type", S),
        ("stock_balance", MONEY), ("cost_amount", MONEY), ("stock_asset", MONEY),
        ("occur_date", D), ("etl_dt", D)),
    "fund_trades": _struct(
        ("serial_no", L), ("cust_no", S), ("fund_code", S), ("business_code", S),
        ("app_amt", MONEY), ("cfm_amt", MONEY), ("occur_date", D), ("etl_dt", D)),
    "bank_transfers": _struct(
        ("trf_no", L), ("cust_no", S), ("request_type", S), ("return_info", S),
        ("occur_bal", MONEY), ("request_date", I), ("etl_dt", D)),
    "app_clicks": _struct(
        ("click_id", L), ("cust_no", S), ("category", S), ("page_name", S),
        ("event_time", T.TimestampNTZType()), ("ds", D)),
    "trade_calendar": _struct(
        ("occur_date", S), ("last_occur_date", S), ("next_occur_date", S),
        ("year", I), ("etl_dt", D)),
    "instrument_tags": _struct(
        ("code", S), ("species_type", S), ("tag_type", S), ("tag_value", S),
        ("weight", T.DecimalType(9, 4)), ("init_date", D)),
    "fund_types": _struct(
        ("fund_type", S), ("fund_type_name", S), ("init_date", D)),
    "index_returns": _struct(
        ("secucode", S), ("tradedate", D), ("chg_1y", DBL), ("init_date", D)),
    "algorithms": _struct(
        ("algorithm_id", L), ("algorithm_name", S), ("algorithm_vision", S), ("algorithm_type", S),
        ("apply_client_scope", S), ("creater", S), ("create_time", T.TimestampNTZType()),
        ("algorithm_description", S), ("algorithm_state", S), ("init_date", D)),
    "factors": _struct(
        ("factor_id", L), ("algorithm_id", L), ("factor_name", S), ("factor_type", S),
        ("factor_table", S), ("factor_column", S), ("is_del", S), ("init_date", D)),
    "tasks": _struct(
        ("task_id", L), ("task_name", S), ("task_type", S), ("task_sdate", D), ("task_edate", D),
        ("client_scope", S), ("reject_client", S), ("recom_num_up", L), ("series_code", L),
        ("series_name", S), ("algorithm_id", L), ("algorithm_name", S), ("algorithm_vision", S),
        ("creater", S), ("create_time", T.TimestampNTZType()), ("is_del", S), ("init_date", D)),
}

TABLES = tuple(SCHEMAS)
