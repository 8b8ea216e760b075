"""The catalogs of recommendation algorithms, their input factors and marketing tasks.

Catalog tables have a fixed size: people enter their rows. Lists in them, such
as customer groups or customer numbers, are texts joined by ``|``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.gather import gather
from fundlens.operators.tables import (append_with_keys, filter_records, partition_complete, read_table,
                                       split_version, write_snapshot)

def listed(text: str | Column) -> Column:
    """The trimmed, non-blank items of a ``|``-joined list; an empty list for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    items = F.transform(F.split(F.coalesce(text, F.lit("")), r"\|"), lambda item: F.trim(item))
    return F.filter(items, lambda item: item != "")


def client_groups() -> Column:
    """Names of the groups that a row of the customer segments belongs to."""
    return F.array_compact(F.array(
        F.when(F.col("is_fund_user").isin(1, 2), "基金客户"),
        F.when(F.col("is_stock_user") == 1, "股票客户"),
        F.when(F.col("is_new_user") == 1, "新客户")))


def in_scope(groups: Column, scope: Column) -> Column:
    """Whether any of the groups is in scope; an empty scope means everyone."""
    return (F.size(scope) == 0) | F.arrays_overlap(groups, scope)


def constant_rows(rows: DataFrame) -> Column:
    """The rows of a fixed-size catalog selection as one constant array of structs."""
    schema = T.ArrayType(rows.schema)
    values = [row.asDict(recursive=True) for row in rows.collect()]
    return F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), schema)


def find_algorithms(algorithms: DataFrame, factors: DataFrame, terms: Sequence[str],
                    page: int = 1, size: int = 10) -> DataFrame:
    """One page of algorithms per search term, newest first, each with its live factors.

    A term is a part of the name, a version, or both in one word (``riskv1.2``).
    ``position`` counts from 1 over all matches of the term, ``total`` is their number.
    """
    def matches(term: str) -> Column:
        name, version = split_version(term)
        found = F.col("algorithm_name").contains(name)
        return found if version is None else found & (F.col("algorithm_vision") == version)

    hits = algorithms.select(
        "algorithm_id", "algorithm_name", "algorithm_vision", "create_time",
        F.explode(F.array_compact(F.array(*[F.when(matches(t), F.lit(t)) for t in terms]))).alias("term"))
    newest = Window.partitionBy("term").orderBy(F.col("create_time").desc(), F.col("algorithm_id").desc())
    placed = hits.select("term", F.row_number().over(newest).alias("position"),
                         F.count(F.lit(1)).over(Window.partitionBy("term")).alias("total"),
                         "algorithm_id", "algorithm_name", "algorithm_vision")
    shown = placed.where((F.col("position") > (page - 1) * size) & (F.col("position") <= page * size))
    return with_factors(shown, factors.where(F.col("is_del") == "0")).select(
        "term", "position", "total", "algorithm_id", "algorithm_name", "algorithm_vision", "factors")


def with_factors(algorithms: DataFrame, factors: DataFrame) -> DataFrame:
    """Adds each algorithm's factors in order of their id, an empty list where there are none."""
    item = F.struct("factor_id", "factor_type", "factor_name", "factor_table", "factor_column")
    nested = factors.groupBy("algorithm_id").agg(F.array_sort(F.collect_list(item)).alias("factors"))
    none = F.array().cast(nested.schema["factors"].dataType)
    return algorithms.join(nested, "algorithm_id", "left").withColumn("factors", F.coalesce("factors", none))


def placed_page(records: DataFrame, id_col: str, name_col: str, order: Sequence[Column], page: int = 1,
                size: int = 10) -> DataFrame:
    """One page of records: ``position`` counts from 1 over all of them, ``total`` is their number."""
    everything = Window.partitionBy()  # a catalog has a fixed size
    placed = records.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("position"),
        F.count(F.lit(1)).over(everything).alias("total"), F.col(id_col).alias("id"), F.col(name_col).alias("name"))
    return placed.where((F.col("position") > (page - 1) * size) & (F.col("position") <= page * size))


def search_algorithms(algorithms: DataFrame, name: str | None = None, page: int = 1, size: int = 10,
                      **equals: str | None) -> DataFrame:
    """Algorithms whose name contains ``name`` and whose columns equal the other filters, newest first."""
    found = filter_records(algorithms, equals, {"algorithm_name": name})
    return placed_page(found, "algorithm_id", "algorithm_name",
                       [F.col("create_time").desc(), F.col("algorithm_id").desc()], page, size)


def search_tasks(tasks: DataFrame, name: str | None = None, algorithm: str | None = None, page: int = 1,
                 size: int = 10, **equals: str | None) -> DataFrame:
    """Live tasks by parts of their own and their algorithm's name, and by columns equal to the other
    filters, newest first. A filter that is missing, blank or ``null`` does not restrict."""
    found = filter_records(tasks.where(F.col("is_del") == "0"), equals, {"task_name": name, "algorithm_name": algorithm})
    return placed_page(found, "task_id", "task_name", [F.col("create_time").desc(), F.col("task_id").desc()], page, size)


def search_factors(factors: DataFrame, algorithms: DataFrame, algorithm: str, page: int = 1, size: int = 10) -> DataFrame:
    """Live factors of the algorithms whose name contains ``algorithm``; a blank name finds none."""
    named = filter_records(algorithms, contains={"algorithm_name": algorithm}, blank_matches_nothing=True)
    found = factors.where(F.col("is_del") == "0").join(named.select("algorithm_id"), "algorithm_id", "left_semi")
    return placed_page(found, "factor_id", "factor_name", [F.col("factor_id").asc()], page, size)


def blank_to_null(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in rows.schema])


def numbered_after(rows: DataFrame, catalog: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Gives the rows, in ``order``, the ids that follow the catalog's highest one."""
    highest = catalog.agg(F.max(id_col)).first()[0] or 0
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return rows.withColumn(f"new_{id_col}", (F.lit(highest) + place).cast("long"))


def new_algorithms(algorithms: DataFrame, factors: DataFrame, submitted: DataFrame,
                   submitted_factors: DataFrame, as_of: date) -> DataFrame:
    """Submitted algorithms as new catalog records, each with its factors in one row.

    The submissions' own ids only say which factors belong to which algorithm
    and in which order they are numbered; the new ids follow the highest ones of
    the two catalogs without gaps. Empty texts become NULL.
    """
    numbered = numbered_after(blank_to_null(submitted), algorithms, "algorithm_id", ["algorithm_id"])
    own = blank_to_null(submitted_factors).join(numbered.select("algorithm_id", "new_algorithm_id"), "algorithm_id")
    own = numbered_after(own, factors, "factor_id", ["new_algorithm_id", "factor_id"])
    renumbered = own.drop("algorithm_id", "factor_id").withColumnsRenamed(
        {"new_algorithm_id": "algorithm_id", "new_factor_id": "factor_id"})
    return with_factors(numbered.drop("algorithm_id").withColumnRenamed("new_algorithm_id", "algorithm_id").withColumn(
        "init_date", F.lit(as_of)), renumbered)


REGISTERED, NEW_TASKS = "registered_algorithms", "registered_tasks"
# What a submitted task means where it leaves a field empty: a promotion, for everyone, that rejects no one.
TASK_DEFAULTS = {"task_type": "0", "client_scope": "", "reject_client": "", "is_del": "0"}


def registered(spark: SparkSession, path: str, like: DataFrame, before: date | None = None) -> DataFrame:
    """Stored registrations with the columns of ``like``, without those that a stopped run left unfinished."""
    table = read_table(spark, path)
    if table is None:
        return like.limit(0)
    days = [r[0] for r in table.select("init_date").distinct().collect()]
    whole = [d for d in days if partition_complete(spark, path, d) and (before is None or d < before)]
    return table.where(F.col("init_date").isin(whole)).select(*like.columns)


def register_algorithms(spark: SparkSession, root: str, algorithms: DataFrame, factors: DataFrame,
                        submitted: DataFrame, submitted_factors: DataFrame, as_of: date) -> DataFrame:
    """Append submitted algorithms and their factors to the stored catalogs and return them.

    An algorithm and its factors are one stored row, and the rows of a date
    count only once all are written, so that no algorithm ever appears without
    its factors. Registering a date again replaces that date's records, under
    the same ids.
    """
    path = f"{root}/{REGISTERED}"
    earlier = registered(spark, path, with_factors(submitted, submitted_factors), before=as_of)
    known = algorithms.select("algorithm_id").unionByName(earlier.select("algorithm_id"))
    known_factors = factors.select("factor_id").unionByName(
        earlier.select(F.explode("factors.factor_id").alias("factor_id")))
    new = new_algorithms(known, known_factors, submitted, submitted_factors, as_of)
    write_snapshot(new, path, as_of=as_of)
    return registered(spark, path, new).where(F.col("init_date") == F.lit(as_of))


def catalogs_with_registered(spark: SparkSession, root: str, algorithms: DataFrame,
                             factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The algorithm and factor catalogs together with all stored registrations."""
    added = registered(spark, f"{root}/{REGISTERED}", with_factors(algorithms, factors))
    own = added.select("algorithm_id", "init_date", F.inline("factors")).withColumn("is_del", F.lit("0"))
    return algorithms.unionByName(added.drop("factors")), factors.unionByName(own)


def register_tasks(spark: SparkSession, root: str, tasks: DataFrame, submitted: DataFrame, as_of: date,
                   order: Sequence[str | Column]) -> DataFrame:
    """Append submitted marketing tasks to the stored ones and return the whole catalog.

    Ids follow the highest one in ``order``; empty fields take ``TASK_DEFAULTS``.
    Registering a date again replaces that date's tasks, under the same ids.
    """
    path = f"{root}/{NEW_TASKS}"
    known = tasks.unionByName(registered(spark, path, tasks, before=as_of))
    new = append_with_keys(known, submitted, "task_id", as_of, order, TASK_DEFAULTS).where(
        F.col("task_id") > (known.agg(F.max("task_id")).first()[0] or 0))
    write_snapshot(new, path, as_of=as_of)
    return tasks.unionByName(registered(spark, path, tasks))


def algorithm_inputs(algorithms: DataFrame, factors: DataFrame, segments: DataFrame,
                     tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customer factor values for every online algorithm, and the factors that name no known column.

    ``tables`` are the feature tables by name, with one row per ``uid``; their
    numeric columns can be factors. Values are gathered once per customer; the
    rows of a customer's algorithms are then made in place, without a shuffle.
    """
    known = {f"{name}.{field.name}": (name, field.name) for name, table in tables.items()
             for field in table.schema if isinstance(field.dataType, T.NumericType)}
    online = algorithms.where(F.col("algorithm_state") == "0")
    wanted = factors.where((F.col("is_del") == "0") & (F.col("factor_type") == "0")).join(
        online.select("algorithm_id"), "algorithm_id", "left_semi").withColumn(
        "key", F.concat("factor_table", F.lit("."), "factor_column"))
    resolved = F.coalesce(F.col("key").isin(*known), F.lit(False))
    unresolved = wanted.where(~resolved).select(
        "factor_id", "algorithm_id", "factor_table", "factor_column",
        F.when(F.coalesce(F.col("factor_table").isin(*tables), F.lit(False)), "column")
        .otherwise("table").alias("missing"))
    used = online.join(wanted.where(resolved).groupBy("algorithm_id").agg(
        F.array_sort(F.collect_set("key")).alias("keys")), "algorithm_id").select(
        "algorithm_id", listed("apply_client_scope").alias("scope"), "keys")

    needed: dict[str, list[str]] = {}
    for (key,) in used.select(F.explode("keys")).distinct().orderBy("col").collect():
        needed.setdefault(known[key][0], []).append(known[key][1])
    per_customer = gather("uid", {"audience": segments.select("uid", client_groups().alias("groups"))} | {
        name: tables[name].select("uid", *columns) for name, columns in needed.items()})
    values = [part for name, columns in needed.items() for c in columns
              for part in (F.lit(f"{name}.{c}"), F.col(f"{name}.{c}").cast("double"))]
    all_values = F.create_map(*values) if values else F.create_map().cast("map<string,double>")
    rows = per_customer.where(F.col("audience").isNotNull()).select(
        "uid", F.col("audience.groups").alias("groups"), all_values.alias("all_values"),
        F.explode(constant_rows(used)).alias("algorithm"))
    rows = rows.where(in_scope(F.col("groups"), F.col("algorithm.scope"))).select(
        F.col("algorithm.algorithm_id").alias("algorithm_id"), "uid",
        F.map_filter("all_values", lambda k, v: F.array_contains(F.col("algorithm.keys"), k)).alias("factors"))
    return rows, unresolved


def live_tasks(tasks: DataFrame, as_of: date) -> DataFrame:
    """Marketing tasks that run on ``as_of``; a missing first or last day is no bound."""
    day = F.lit(as_of)
    return tasks.where((F.col("is_del") == "0") & (F.col("init_date") <= day)
                       & (F.coalesce("task_sdate", day) <= day) & (F.coalesce("task_edate", day) >= day))
