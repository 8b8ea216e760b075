"""Searching and extending the catalogs, on small rows made up for the tests."""

import tempfile
from datetime import date, datetime
from pathlib import Path

from fundlens.operators import catalog
from rows import D, table


def algorithms(spark, *rows):
    return table(spark, "algorithms", [dict(algorithm_id=i, algorithm_name=name, algorithm_vision=version, creater="",
                                            create_time=datetime(2026, 1, day), algorithm_state=state, init_date=date(2026, 1, day))
                                       for i, name, version, day, state in rows])


def factors(spark, *rows):
    return table(spark, "factors", [dict(factor_id=i, algorithm_id=of, factor_name=name, is_del=gone, factor_type="0",
                                         init_date=date(2026, 1, 1)) for i, of, name, gone in rows])


def tasks(spark, *rows):
    return table(spark, "tasks", [dict(task_id=i, task_name=name, task_type=kind, algorithm_name=of, is_del=gone,
                                       create_time=datetime(2026, 1, day), init_date=date(2026, 1, day))
                                  for i, name, kind, of, day, gone in rows])


def found(page):
    return [(r.position, r.total, r.id) for r in page.orderBy("position").collect()]


def test_searches_filter_order_and_page(spark):
    known = algorithms(spark, (1, "match", "v1.0", 1, "0"), (2, "match", "v2.0", 3, "1"), (3, "rank match", "v1.0", 3, "0"))
    assert found(catalog.search_algorithms(known, "match")) == [(1, 3, 3), (2, 3, 2), (3, 3, 1)]
    assert found(catalog.search_algorithms(known, "match", algorithm_state="0", size=1, page=2)) == [(2, 2, 1)]
    own = factors(spark, (7, 1, "a", "0"), (5, 2, "b", "0"), (6, 1, "c", "1"), (9, 4, "d", "0"))
    assert found(catalog.search_factors(own, known, "match")) == [(1, 2, 5), (2, 2, 7)]
    for blank in (" ", "", "null"):
        assert found(catalog.search_factors(own, known, blank)) == []
    offers = tasks(spark, (1, "bond a", "1", "match", 2, "0"), (2, "bond b", "0", "rank", 2, "0"), (3, "bond c", "1", "x", 9, "1"))
    assert found(catalog.search_tasks(offers, name="null", task_type=" ")) == [(1, 2, 2), (2, 2, 1)]
    assert found(catalog.search_tasks(offers, name="bond", task_type="1")) == [(1, 1, 1)]
    terms = {(r.term, r.position): (r.algorithm_name, r.algorithm_vision, [f.factor_id for f in r.factors])
             for r in catalog.find_algorithms(known, own, ["matchv2.0", "v1.0"]).collect()}
    assert terms == {("matchv2.0", 1): ("match", "v2.0", [5]), ("v1.0", 1): ("rank match", "v1.0", []),
                     ("v1.0", 2): ("match", "v1.0", [7])}


def test_registered_algorithms_follow_the_highest_ids_with_their_factors(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known, own = algorithms(spark, (1, "a", "v1", 1, "0"), (40, "b", "v1", 1, "0")), factors(spark, (9, 1, "f", "1"))
    new = algorithms(spark, (3, "c", "", 1, "0"), (2, "d", "v1", 1, "0"))
    new_factors = factors(spark, (2, 3, "late", "0"), (1, 3, "", "0"), (8, 77, "nobody's", "0"))

    def ids(rows):
        return {r.algorithm_id: (r.algorithm_name, r.creater, [(f.factor_id, f.factor_name) for f in r.factors]) for r in rows.collect()}

    first = {41: ("d", None, []), 42: ("c", None, [(10, None), (11, "late")])}
    for _ in range(2):  # a repeated run registers nothing twice
        assert ids(catalog.register_algorithms(spark, root, known, own, new, new_factors, date(2026, 6, 25))) == first
    later = catalog.register_algorithms(spark, root, known, own, new, new_factors, D)
    assert ids(later) == {43: ("d", None, []), 44: ("c", None, [(12, None), (13, "late")])}
    both, all_factors = catalog.catalogs_with_registered(spark, root, known, own)
    assert sorted(r.algorithm_id for r in both.collect()) == [1, 40, 41, 42, 43, 44]
    assert sorted((r.factor_id, r.algorithm_id) for r in all_factors.collect()) == [(9, 1), (10, 42), (11, 42), (12, 44), (13, 44)]
    # A run that stopped while it wrote leaves neither algorithms nor factors.
    Path(f"{root}/{catalog.REGISTERED}/init_date={D}/_SUCCESS").unlink()
    both, all_factors = catalog.catalogs_with_registered(spark, root, known, own)
    assert both.count() == 4 and all_factors.count() == 3


def test_registered_tasks_get_ids_and_defaults(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known = tasks(spark, (5, "a", "1", "x", 1, "0"))
    new = tasks(spark, (None, "c", " ", "x", 3, None), (None, "b", "1", "x", 2, "0"))
    for _ in range(2):
        rows = catalog.register_tasks(spark, root, known, new, D, ["create_time"]).collect()
        assert sorted((r.task_id, r.task_name, r.task_type, r.is_del, r.client_scope, r.init_date) for r in rows) == [
            (5, "a", "1", "0", None, date(2026, 1, 1)), (6, "b", "1", "0", "", D), (7, "c", "0", "0", "", D)]
