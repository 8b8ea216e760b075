"""Closed stock holding spells kept current from newly loaded positions.

A night's state has one row per lot, the snapshots of an account, customer and
security with one balance and cost. It holds all that later nights need of the
loads so far, so a night reads the state of the run before it and the rows
loaded since.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators.performance import LINE
from fundlens.operators.tables import partition_complete, read_table, write_snapshot
from fundlens.params import add_months
from fundlens.sources.tables import between, trim_cols

LOT = [*LINE, "stock_balance", "cost_amount"]
STATE = "spell_state"
SPELLS = "holding_spells"


def next_state(before: DataFrame | None, loaded: DataFrame, start: date) -> DataFrame:
    """The state after ``loaded``, rows that were all loaded later than those ``before`` knows.

    ``bdate`` is the lot's first load date, ``last_dt`` the load date of the
    line's latest snapshot if it belongs to the lot, and ``ended`` the dates
    from ``start`` on at which the next snapshot had another balance. Everything
    runs on one partitioning by account, customer and security.
    """
    rows = trim_cols(loaded, *LINE, "sec_type").where(
        F.col("stock_balance").isNotNull() & F.col("cost_amount").isNotNull())
    rows = rows.select(
        *LOT, "etl_dt", F.struct("occur_date", "stock_balance", "cost_amount", "stock_asset", "sec_type").alias("place"),
        F.col("etl_dt").alias("first_dt"), F.array().cast("array<date>").alias("ended"))
    if before is not None:
        known = before.select(*LOT, F.col("last_dt").alias("etl_dt"), F.lit(None).cast(rows.schema["place"].dataType)
                              .alias("place"), F.col("bdate").alias("first_dt"), "ended")
        rows = known.unionByName(rows)
    rows = rows.repartition(*LINE).dropDuplicates()
    # A lot whose line has moved on has no snapshot date; it stands apart from the line's order.
    order = Window.partitionBy(*LINE, F.col("etl_dt").isNull()).orderBy("etl_dt", "place")
    placed = rows.select("*", F.lead("stock_balance").over(order).alias("next_balance"),
                         F.lead(F.lit(True)).over(order).alias("has_next"))
    seen = F.col("etl_dt").isNotNull()
    ends = seen & F.col("has_next") & (F.col("next_balance") != F.col("stock_balance"))
    return placed.groupBy(*LOT).agg(
        F.min("first_dt").alias("bdate"),
        F.max(F.when(seen & F.col("has_next").isNull(), F.col("etl_dt"))).alias("last_dt"),
        F.flatten(F.collect_list("ended")).alias("earlier"),
        F.collect_list(F.when(ends, F.col("etl_dt"))).alias("later")).select(
        *LOT, "bdate", "last_dt", F.filter(F.concat("earlier", "later"), lambda d: d >= F.lit(start)).alias("ended"))


def closed_spells(state: DataFrame, start: date, as_of: date) -> DataFrame:
    """The spells that ended in ``[start, as_of]``, as a run over all history finds them.

    A line's latest snapshot also ends a spell, unless it is from ``as_of`` itself.
    """
    ends = F.concat("ended", F.array_compact(F.array("last_dt")))
    return state.select(
        "cuid", F.col("cust_no").alias("uid"), "sec_code", "bdate", F.explode(ends).alias("edate")).where(
        between("edate", start, as_of) & (F.col("edate") != F.lit(as_of)) & (F.col("bdate") < F.col("edate"))).withColumn(
        "holdday", F.datediff("edate", "bdate").cast("int"))


def update_spells(spark: SparkSession, root: str, stock_holdings: DataFrame, as_of: date) -> DataFrame:
    """Run the night ``as_of``: store its state and its closed spells, and return the spells.

    The night continues from the latest earlier night that has a state, and so
    takes in the loads of nights that were missed. Both tables keep a partition
    for each night, which another run of the same night replaces.
    """
    start = add_months(as_of, -12)
    states = read_table(spark, f"{root}/{STATE}")
    nights = [] if states is None else [r[0] for r in states.select("init_date").distinct().collect()]
    earlier = max((n for n in nights if n < as_of and partition_complete(spark, f"{root}/{STATE}", n)), default=None)
    loaded = stock_holdings.where(F.col("etl_dt") <= F.lit(as_of))
    before = None
    if earlier is not None:
        loaded = loaded.where(F.col("etl_dt") > F.lit(earlier))
        before = states.where(F.col("init_date") == F.lit(earlier)).drop("init_date")
    night = F.lit(as_of).alias("init_date")
    write_snapshot(next_state(before, loaded, start).select("*", night), f"{root}/{STATE}", as_of=as_of)
    state = read_table(spark, f"{root}/{STATE}").where(F.col("init_date") == F.lit(as_of))
    write_snapshot(closed_spells(state, start, as_of).select("*", night), f"{root}/{SPELLS}", as_of=as_of)
    return read_table(spark, f"{root}/{SPELLS}").where(F.col("init_date") == F.lit(as_of))
