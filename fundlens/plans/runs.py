"""Jobs that write tables: typed load, return backfill and the nightly batch.

Written tables live in a warehouse folder on shared storage. Every write
replaces whole partitions, so a job that is retried, stopped and restarted,
or run twice, leaves the tables as one clean run would. Later steps read
what earlier steps wrote, which also keeps each step's plan short.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import performance, spells
from fundlens.operators.profile import customer_profile
from fundlens.operators.tables import (incremental_refresh, missing_partitions, partition_complete,
                                       read_table, write_snapshot)
from fundlens.params import RunParams, add_months, month_end
from fundlens.plans import jobs
from fundlens.plans.features import Features
from fundlens.session import fresh_dir
from fundlens.sources.schemas import SCHEMAS
from fundlens.sources.tables import Sources, between, parse_yyyymmdd, trim_cols
from fundlens.warehouse import FeatureStore


# ---------------------------------------------------------------- typed load
def load_security_pnl(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw P&L rows into typed rows and quarantined rows.

    Returns ``(loaded, quarantine)``: loaded rows have trimmed ids and a
    date ``occur_date`` and are distinct; rows whose ``occur_date`` is not a
    calendar date keep their raw values with ``reason = 'bad_date'``.
    """
    trimmed = trim_cols(raw, "cust_no", "fund_acct", "sec_code").withColumn(
        "_day", parse_yyyymmdd("occur_date"))
    loaded = (trimmed.where(F.col("_day").isNotNull())
              .withColumn("occur_date", F.col("_day")).drop("_day").dropDuplicates())
    quarantine = raw.where(parse_yyyymmdd("occur_date").isNull()).withColumn(
        "reason", F.lit("bad_date"))
    return loaded, quarantine


def write_security_pnl(spark: SparkSession, source_path: str, target: str,
                       quarantine_path: str) -> DataFrame:
    """Load raw P&L with its declared schema into a table partitioned by load date."""
    raw = spark.read.schema(SCHEMAS["security_pnl"]).parquet(source_path)
    loaded, quarantine = load_security_pnl(raw)
    write_snapshot(loaded, target, partition_col="etl_dt")
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return read_table(spark, target, None)


def security_pnl_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed daily P&L table loaded from the source folder."""
    out = fresh_dir(spark, "security-pnl-load")
    return write_security_pnl(spark, f"{source_dir}/security_pnl.parquet", f"{out}/security_pnl",
                              f"{out}/security_pnl_quarantine")


# ---------------------------------------------------------------- backfill
def month_ends(first: date, last: date) -> list[date]:
    out, d = [], month_end(first)
    while d <= last:
        out.append(d)
        d = month_end(add_months(date(d.year, d.month, 1), 1))
    return out


def period_return_backfill(security_pnl: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """One-year return evaluated at each as-of date, one partition per date.

    The daily roll-up runs once over the union of all windows. Days that lie
    in the windows of the same as-of dates are summed first, so that only a few
    sums per customer, not the daily rows, are repeated for each as-of date.
    """
    lo = min(add_months(a, -12) for a in as_of_dates)
    hi = max(as_of_dates)
    daily = performance.daily_pnl(security_pnl, lo, hi)
    dates = F.array(*[F.lit(a) for a in sorted(as_of_dates)])
    # Windows begin and end in the order of their dates, so those that hold a day follow each other.
    over = F.size(F.filter(dates, lambda a: a < F.col("init_date")))
    begun = F.size(F.filter(dates, lambda a: F.add_months(a, -12) <= F.col("init_date")))
    base = (F.coalesce("d_begin_position", F.lit(0)) + F.coalesce("d_begin_midway_asset", F.lit(0))
            + F.coalesce("d_begin_debt", F.lit(0)))
    spans = daily.groupBy(F.col("cust_no").alias("uid"), over.alias("_over"), begun.alias("_begun")).agg(
        F.sum("d_profit").alias("_profit"), F.sum("d_asset_in").alias("_in"),
        F.min(F.struct("init_date", "occur_date", base.alias("base"))).alias("_first"))
    held = spans.where("_begun > _over").withColumn(
        "_asof", F.explode(F.slice(dates, F.col("_over") + 1, F.col("_begun") - F.col("_over"))))
    per = held.groupBy("_asof", "uid").agg(
        F.sum("_profit").alias("_profit"), F.sum("_in").alias("_in"), F.min("_first").alias("_first"))
    from fundlens.functions.numeric import ratio_pct, zero_if_null
    return per.select(
        F.col("_asof").alias("init_date"), "uid", F.add_months("_asof", -12).alias("start_time"),
        F.col("_asof").alias("end_time"), F.lit("1Y").alias("type"),
        ratio_pct(zero_if_null("_profit"), F.col("_first.base") + zero_if_null("_in"), 4)
        .alias("profit_ratio"))


def write_backfill(spark: SparkSession, security_pnl: DataFrame, as_of_dates: list[date],
                   target: str) -> list[date]:
    """Write the backfill, resuming at the first as-of date not yet written."""
    done = read_table(spark, target)
    have = set() if done is None else {r[0] for r in done.select("init_date").distinct().collect()}
    pending = sorted(as_of_dates)
    for i, a in enumerate(pending):
        if a not in have:
            pending = pending[i:]
            break
    else:
        return []
    write_snapshot(period_return_backfill(security_pnl, pending), target)
    return pending


BACKFILL_COLUMNS = ["init_date", "uid", "start_time", "end_time", "type", "profit_ratio"]


def period_return_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end one-year returns from July 2025 to May 2026, plus the business date."""
    src = Sources(spark, source_dir)
    dates = month_ends(date(2025, 7, 1), date(2026, 5, 31)) + [jobs.NIGHTLY_AS_OF]
    target = fresh_dir(spark, "period-return-backfill") + "/period_return"
    write_backfill(spark, src.security_pnl, dates, target)
    return read_table(spark, target).select(*BACKFILL_COLUMNS)


# ---------------------------------------------------------------- nightly batch
NIGHTLY_STEPS = [
    "period_return", "return_curve", "max_drawdown", "holding_spells", "holding_period",
    "weekly_position", "stock_activity", "customer_segments", "risk_tolerance", "fund_affinity",
    "stock_affinity", "tag_affinity", "tag_dictionary", "fund_type_dictionary", "latest_purchases",
    "purchased_fund_types", "held_fund_types", "suitable_fund_type", "preferred_fund_types",
    "behaviour_features", "propensity_new_fund", "propensity_existing_fund", "customer_profile",
]


class NotReady(RuntimeError):
    pass


def _completed(spark: SparkSession, warehouse: str, as_of: date) -> set[str]:
    log = read_table(spark, f"{warehouse}/_completed")
    if log is None:
        return set()
    return {r[0] for r in log.where(F.col("as_of") == F.lit(as_of)).select("step").distinct().collect()}


def _mark(spark: SparkSession, warehouse: str, step: str, as_of: date) -> None:
    row = spark.range(1, numPartitions=1).select(F.lit(step).alias("step"), F.lit(as_of).alias("as_of"))
    row.write.mode("append").parquet(f"{warehouse}/_completed")


def _stored(spark: SparkSession, warehouse: str, step: str, as_of: date, columns: list[str]) -> DataFrame:
    table = spark.read.parquet(f"{warehouse}/{step}")
    part = table.where(F.col("init_date") == F.lit(as_of))
    return part.select(*columns)


def run_nightly(spark: SparkSession, sources: Sources, params: RunParams, warehouse: str) -> DataFrame | None:
    """Gate on source readiness, run every feature step for ``params.as_of`` and
    return the profile.

    Steps run in dependency order; each writes its table's partition for the
    business date and later steps read the written tables. A stopped run
    restarts at the first step that the completion log lacks or whose
    partition is missing or partial, and a second run rewrites nothing. Returns None (having
    written nothing) when a required source column is missing or empty.
    """
    from fundlens.operators.tables import column_readiness
    as_of = params.as_of
    ready = column_readiness(jobs.readiness_inputs(sources, as_of), jobs.NIGHTLY_REQUIRED)
    missing = [r for r in ready.where(~F.col("ready")).collect()]
    if missing:
        return None
    done = _completed(spark, warehouse, as_of)
    features = Features(sources, params)

    daily_path = f"{warehouse}/daily_pnl"
    loads = sources.security_pnl.select("etl_dt")
    restart = "daily_pnl" not in done or bool(
        missing_partitions(spark, daily_path, loads, params.daily_pnl_start, as_of))
    if restart:
        incremental_refresh(spark, daily_path,
                            lambda start: performance.daily_pnl(sources.security_pnl, start, as_of),
                            params.daily_pnl_start, as_of, loads=loads)
        _mark(spark, warehouse, "daily_pnl", as_of)
    features.use("daily_pnl", spark.read.parquet(daily_path).where(
        between("init_date", params.daily_pnl_start, as_of)).select(*performance.DAILY_PNL_COLUMNS))

    for step in NIGHTLY_STEPS:
        columns = features.table(step).columns
        if restart or step not in done or not partition_complete(spark, f"{warehouse}/{step}", as_of):
            restart = True
            df = features.table(step)
            if step == "customer_profile":
                parts = FeatureStore(spark, warehouse).replace(features.profile_parts, "profile_parts", as_of)
                df = customer_profile(parts, as_of)
            elif step == "weekly_position":  # other weeks are not stored, so they need not be computed
                df = performance.weekly_position(performance.assets_in_week_of(sources.cust_assets, as_of),
                                                 sources.trade_calendar, params.weekly_position_start, as_of)
            if "init_date" not in df.columns:
                df = df.withColumn("init_date", F.lit(as_of))
            elif step == "weekly_position":
                df = performance.position_in_week_of(df, as_of).withColumn("init_date", F.lit(as_of))
            write_snapshot(df, f"{warehouse}/{step}", as_of=as_of)
            _mark(spark, warehouse, step, as_of)
        features.use(step, _stored(spark, warehouse, step, as_of, columns))
    return features.customer_profile


def nightly_profile_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nightly batch into a new warehouse folder and return its profile."""
    warehouse = fresh_dir(spark, "nightly")
    params = RunParams(as_of=jobs.NIGHTLY_AS_OF)
    profile = run_nightly(spark, Sources(spark, source_dir), params, warehouse)
    if profile is None:
        empty = Features(Sources(spark, source_dir), params).customer_profile
        return empty.limit(0)
    return profile


# ---------------------------------------------------------------- missed nights
MISSED_NIGHTS = [date(2026, 6, day) for day in range(22, 27)]


def catch_up_profiles(spark: SparkSession, sources: Sources, nights: list[date], target: str) -> DataFrame:
    """Build the customer profile of every missed night and return those nights' rows.

    Each night is computed as of its own date and replaces its own partition,
    so nights do not depend on each other. A restarted run begins at the
    first night whose partition is missing or partial.
    """
    restart = False
    for night in sorted(nights):
        restart = restart or not partition_complete(spark, target, night)
        if restart:
            write_snapshot(Features(sources, RunParams(as_of=night), materialize=True).customer_profile, target, as_of=night)
    return read_table(spark, target).where(F.col("init_date").isin(nights))


def missed_nights_catchup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles of the five trading days of one week."""
    target = fresh_dir(spark, "missed-nights") + "/customer_profile"
    return catch_up_profiles(spark, Sources(spark, source_dir), MISSED_NIGHTS, target)


# ---------------------------------------------------------------- nightly holding spells
SPELL_NIGHTS = [date(2026, 6, day) for day in (22, 23, 25, 26)]   # the night of the 24th did not run


def holding_spells_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed holding spells of four nights, each from the loads since the night before; one night was missed."""
    root = fresh_dir(spark, "nightly-spells")
    holdings = Sources(spark, source_dir).stock_holdings
    for night in SPELL_NIGHTS:
        spells.update_spells(spark, root, holdings, night)
    return read_table(spark, f"{root}/{spells.SPELLS}").select(
        "init_date", "cuid", "uid", "sec_code", "bdate", "edate", "holdday")
