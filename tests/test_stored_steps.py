"""Long computations are cut into stored steps, and repeat only small sums."""

from datetime import date

import pytest

from fundlens.plans import jobs, runs
from fundlens.sources.tables import Sources


def scans(df):
    """How many tables the plan of these rows reads."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_backfill_repeats_sums_not_days_for_each_date(spark, sf0001):
    found = runs.period_return_backfill(Sources(spark, sf0001).security_pnl, [date(2026, 5, 29), date(2026, 6, 26)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Generate explode")[1]
    # whole rows once, days, then the sums of days
    assert below.count("Aggregate [") == 3


def test_profile_is_read_from_stored_parts(spark, sf0001):
    assert scans(jobs.features(spark, sf0001, materialize=True).customer_profile) == 1


@pytest.fixture
def asked(monkeypatch):
    """The runs that profiles are taken from, with whether their tables are stored; each has one made-up profile."""
    found = []

    class OneProfile:
        def __init__(self, sources, params, materialize=False):
            found.append((params.as_of, materialize))
            self.customer_profile = sources.spark.sql(
                f"SELECT 'u' uid, '1#0.50' tags_preference_vector, {params.as_of.day}.00BD buy_possibility, 0D hold_stock_cycle, "
                f"'1#1' buy_fund_type_vector, '101' user_like_fund_type_vector, 0 is_push, DATE'{params.as_of}' init_date")

    for module in (jobs, runs):
        monkeypatch.setattr(module, "Features", OneProfile)
    return found


@pytest.mark.parametrize("name", ["profile_changes", "profile_attribute_merge", "profile_push_delta"])
def test_compared_profiles_are_built_from_stored_tables(spark, sf0001, asked, name):
    assert getattr(jobs, f"{name}_job")(spark, sf0001).count() == 1
    assert asked == [(jobs.PREVIOUS_RUN, True), (jobs.NIGHTLY_AS_OF, True)]


def test_missed_nights_are_built_from_stored_tables(spark, sf0001, asked, tmp_path):
    nights = runs.MISSED_NIGHTS[:2]
    assert runs.catch_up_profiles(spark, Sources(spark, sf0001), nights, str(tmp_path / "profiles")).count() == 2
    assert asked == [(night, True) for night in nights]
