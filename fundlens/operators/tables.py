"""Table operations around the feature jobs: dated snapshots, incremental
refresh, a readiness gate, version folding and catalog maintenance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.ranking import row_number_global
from fundlens.session import fresh_dir


def partition_path(path: str, column: str, value: date) -> str:
    return f"{path.rstrip('/')}/{column}={value.isoformat()}"


def write_snapshot(df: DataFrame, path: str, partition_col: str = "init_date",
                   as_of: date | None = None) -> None:
    """Replace one dated partition (``as_of``) or every partition in ``df``.

    With ``as_of`` only that partition's folder is overwritten, with the
    rows of ``df`` for that date; an empty result leaves the partition empty
    rather than keeping old rows. Without it, the write uses dynamic
    partition overwrite: partitions present in ``df`` are replaced, all
    others are kept. Both forms are idempotent.
    """
    if as_of is not None:
        rows = df.where(F.col(partition_col) == F.lit(as_of)).drop(partition_col)
        rows.write.mode("overwrite").parquet(partition_path(path, partition_col, as_of))
        return
    # Each partition goes to one task, so that it gets few files. Spark splits
    # those with far more rows than the others by their size when they are
    # shuffled, without computing the rows a first time to sample them.
    clustered = df.hint("rebalance", F.col(partition_col))
    (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A partitioned feature table, or None when nothing was written yet."""
    try:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as err:  # missing path
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that several steps read to the shared folder and read them back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_complete(spark: SparkSession, path: str, value: date, partition_col: str = "init_date") -> bool:
    """Whether one dated partition was written to its end, which Spark marks in the folder."""
    context = spark.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(partition_path(path, partition_col, value) + "/_SUCCESS")
    return marker.getFileSystem(context._jsc.hadoopConfiguration()).exists(marker)


def missing_partitions(spark: SparkSession, path: str, loads: DataFrame, first: date, last: date,
                       partition_col: str = "init_date") -> list[date]:
    """Load dates of the source (the one column of ``loads``) for which a table has no partition."""
    day = F.col(loads.columns[0])
    wanted = loads.where((day >= F.lit(first)) & (day <= F.lit(last))).select(day.alias(partition_col)).distinct()
    table = read_table(spark, path)
    if table is not None:
        wanted = wanted.join(table.select(partition_col).distinct(), partition_col, "left_anti")
    return sorted(r[0] for r in wanted.collect())


def highest_partition(spark: SparkSession, path: str, partition_col: str = "init_date") -> date | None:
    """The greatest partition value of a table (None when it is empty or absent)."""
    table = read_table(spark, path)
    if table is None or partition_col not in table.columns:
        return None
    return table.agg(F.max(partition_col)).first()[0]


def incremental_refresh(spark: SparkSession, target: str,
                        build: Callable[[date], DataFrame], full_start: date,
                        as_of: date, partition_col: str = "init_date",
                        loads: DataFrame | None = None) -> date:
    """Recompute partitions from the target's highest one (inclusive) up to ``as_of``.

    ``build(start)`` returns the rows for partitions in ``[start, as_of]``.
    An empty target means a full load from ``full_start``. The highest
    partition is always recomputed, so a run stopped half way through
    writing it resumes without gaps or double counts. Partitions of one write
    appear in no set order; with ``loads``, the source's load dates, the
    refresh starts at the earliest one that the target lacks. Returns the
    first partition rebuilt.
    """
    high = highest_partition(spark, target, partition_col)
    start = full_start if high is None else min(high, as_of)
    if high is not None and loads is not None:
        start = min([start, *missing_partitions(spark, target, loads, full_start, as_of, partition_col)])
    write_snapshot(build(start), target, partition_col)
    return start


def column_readiness(tables: dict[str, DataFrame], required: Sequence[tuple[str, str]]) -> DataFrame:
    """Per required (table, column): whether it exists and how many values it has.

    One scan per table counts the non-NULL values of all its required columns.
    """
    rows = []
    for table_name in dict.fromkeys(t for t, _ in required):
        df = tables[table_name]
        wanted = [c for t, c in required if t == table_name]
        present = [c for c in wanted if c in df.columns]
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in present])
        found = [F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present"),
                          (F.col(c) if c in present else F.lit(0)).cast("long").alias("non_null")) for c in wanted]
        rows.append(counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*found))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("ready", F.col("present") & (F.col("non_null") > 0))


def fold_versions(versions: DataFrame, key: str, order_col: str,
                  keep_blank: Sequence[str] = (), count_col: str = "versions") -> DataFrame:
    """Fold record versions into one current record per key.

    Versions apply in ``order_col`` order; a later version overwrites a field
    only with a value that is non-NULL and, for text, not blank after
    trimming. Fields in ``keep_blank`` apply any non-NULL value. Each field
    is a ``max_by`` over the versions where it is valid, so the fold is one
    aggregate that combines map-side and gives the same record however the
    versions are split across loads.
    """
    fields = [c for c in versions.columns if c not in (key, order_col)]
    types = dict(versions.dtypes)

    def valid(c: str) -> Column:
        if types[c] == "string" and c not in keep_blank:
            return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
        return F.col(c).isNotNull()

    # A field that no version fills keeps what the earliest one has.
    aggs = [F.coalesce(F.max_by(F.col(c), F.when(valid(c), F.col(order_col))),
                       F.min_by(F.col(c), F.col(order_col))).alias(c) for c in fields]
    return versions.groupBy(key).agg(
        *aggs, F.max(order_col).alias(order_col),
        F.count_distinct(order_col).cast("int").alias(count_col)).select(
        key, *fields, order_col, count_col)


def upsert_current(current: DataFrame | None, new_versions: DataFrame, key: str,
                   order_col: str, keep_blank: Sequence[str] = (),
                   count_col: str = "versions") -> DataFrame:
    """Upsert new versions into a folded current table.

    The current row acts as the oldest version; version counts add up.
    """
    folded_new = fold_versions(new_versions, key, order_col, keep_blank, count_col)
    if current is None:
        return folded_new
    both = current.unionByName(folded_new)
    fields = [c for c in folded_new.columns if c not in (key, order_col, count_col)]
    types = dict(both.dtypes)

    def valid(c: str) -> Column:
        if types[c] == "string" and c not in keep_blank:
            return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
        return F.col(c).isNotNull()

    return both.groupBy(key).agg(
        *[F.coalesce(F.max_by(F.col(c), F.when(valid(c), F.col(order_col))),
                     F.min_by(F.col(c), F.col(order_col))).alias(c) for c in fields],
        F.max(order_col).alias(order_col), F.sum(count_col).cast("int").alias(count_col)).select(
        key, *fields, order_col, count_col)


def upsert_records(spark: SparkSession, path: str, versions: DataFrame, as_of: date, key: str,
                   order_col: str, keep_blank: Sequence[str] = ()) -> DataFrame:
    """Bring a table of current records up to ``as_of`` and return its rows.

    The table keeps one partition per run, ``run_date``. A run folds the
    versions loaded since the newest earlier run into that run's records, so
    repeating it writes the same partition again.
    """
    table = read_table(spark, path)
    before = None if table is None else table.where(F.col("run_date") < F.lit(as_of)).agg(F.max("run_date")).first()[0]
    new = versions.where(F.col(order_col) <= F.lit(as_of))
    current = None
    if before is not None:
        current = table.where(F.col("run_date") == F.lit(before)).drop("run_date")
        new = new.where(F.col(order_col) > F.lit(before))
    merged = upsert_current(current, new, key, order_col, keep_blank)
    write_snapshot(merged.withColumn("run_date", F.lit(as_of)), path, "run_date", as_of)
    return spark.read.schema(merged.schema).parquet(partition_path(path, "run_date", as_of))


def filter_records(records: DataFrame, equals: dict[str, object] | None = None,
                   contains: dict[str, str] | None = None, deleted_col: str | None = "is_del",
                   blank_matches_nothing: bool = False) -> DataFrame:
    """Live records that equal or contain the filter values.

    Blank or ``"null"`` filter values mean "no filter" (with
    ``blank_matches_nothing``, a blank substring term matches no row, as in
    factor search). Soft-deleted rows (``deleted_col`` = '1') are hidden.
    """
    def given(v) -> bool:
        return v is not None and str(v).strip() not in ("", "null")

    rows = records
    if deleted_col and deleted_col in records.columns:
        rows = rows.where(F.coalesce(F.col(deleted_col), F.lit("0")) != "1")
    for c, v in (equals or {}).items():
        if given(v):
            rows = rows.where(F.col(c) == F.lit(v))
    for c, v in (contains or {}).items():
        if given(v):
            rows = rows.where(F.col(c).contains(str(v)))
        elif blank_matches_nothing:
            rows = rows.where(F.lit(False))
    return rows


def search_page(records: DataFrame, equals: dict[str, object] | None = None,
                contains: dict[str, str] | None = None, deleted_col: str | None = "is_del",
                order: Sequence[Column] = (), page: int = 1, size: int = 10,
                blank_matches_nothing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Filter as ``filter_records`` does, sort newest first and cut one 1-based page; also the total count.

    Returns ``(page_rows, total)``; the page is a global sort cut with
    ``offset``/``limit``, the paging feature itself.
    """
    rows = filter_records(records, equals, contains, deleted_col, blank_matches_nothing)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    ordered = rows.orderBy(*order) if order else rows
    page_rows = ordered.offset((page - 1) * size).limit(size)
    return page_rows, total


def split_version(term: str | None) -> tuple[str | None, str | None]:
    """A search term such as ``riskv1.2`` split at its last ``v`` into the name part and the version ``v1.2``."""
    if term is None or "v" not in term or "." not in term:
        return term, None
    i = term.rfind("v")
    return term[:i], term[i:]


def append_with_keys(base: DataFrame, rows: DataFrame, key: str, as_of: date,
                     order: Sequence[str | Column], defaults: dict[str, object] | None = None,
                     date_col: str = "init_date") -> DataFrame:
    """Append rows with new ids after the base's highest id, a load date and defaults.

    NULL or empty fields take ``defaults``. Ids are a distributed row number
    over ``order`` (which must be unique, so ids are stable when tasks are
    retried) plus the base's highest id, a single number read first.
    """
    if not order:
        raise ValueError("append_with_keys needs a unique order for stable ids")
    top = base.agg(F.max(key)).first()[0] or 0
    filled = rows
    for c, v in (defaults or {}).items():
        col = F.col(c)
        blank = col.isNull() | (F.trim(col.cast("string")) == "")
        filled = filled.withColumn(c, F.when(blank, F.lit(v)).otherwise(col))
    numbered = row_number_global(filled, list(order), out="_n")
    with_ids = numbered.withColumn(
        key, (F.lit(top) + F.col("_n")).cast(base.schema[key].dataType)).withColumn(
        date_col, F.lit(as_of)).drop("_n")
    return base.unionByName(with_ids.select(*base.columns))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key in ``order`` (a rank filter Spark applies map-side)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def patch_rows(base: DataFrame, patch: DataFrame, key: str, as_of: date,
               blank_is_null: bool = False, stamp_col: str | None = "upd_date") -> DataFrame:
    """Partial update by key: NULL patch values keep the old value.

    With ``blank_is_null`` an empty text value also keeps the old value.
    Patch rows for unknown keys are ignored; patched rows get ``stamp_col``
    set to ``as_of``. A soft delete is a patch of the delete flag.
    """
    fields = [c for c in patch.columns if c != key and c in base.columns]
    renamed = patch.select(key, *[F.col(c).alias(f"_new_{c}") for c in fields],
                           F.lit(True).alias("_patched"))
    joined = base.join(renamed, key, "left")
    cols = []
    for c in base.columns:
        if c in fields:
            new = F.col(f"_new_{c}")
            if blank_is_null and dict(base.dtypes)[c] == "string":
                new = F.when(F.trim(new) != "", new)
            cols.append(F.coalesce(new, F.col(c)).alias(c))
        elif stamp_col and c == stamp_col:
            cols.append(F.when(F.col("_patched"), F.lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def nest_children(parent: DataFrame, child: DataFrame, key: str, type_col: str,
                  deleted_col: str | None = "is_del") -> DataFrame:
    """Attach each parent's live children as a sorted list and as a type → list map.

    Children with ``deleted_col`` = '1' are left out; a parent without live
    children gets an empty list and an empty map, never NULL. One grouped
    join replaces a lookup per parent.
    """
    live = child
    if deleted_col and deleted_col in child.columns:
        live = child.where(F.coalesce(F.col(deleted_col), F.lit("0")) != "1")
    fields = [c for c in child.columns if c != key]
    nested = live.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_kids"))
    joined = parent.join(nested, key, "left")
    kids = F.coalesce(F.col("_kids"), F.array().cast(nested.schema["_kids"].dataType))
    kinds = F.array_distinct(F.transform(kids, lambda k: k[type_col]))
    by_type = F.map_from_arrays(kinds, F.transform(kinds, lambda t: F.filter(kids, lambda k: k[type_col] == t)))
    return joined.select(*parent.columns, kids.alias("children"), by_type.alias("children_by_type"))
