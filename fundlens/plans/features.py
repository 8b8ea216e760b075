"""All feature tables of one run, built lazily and shared between jobs.

``Features`` wires the operators together for one set of sources and one
``RunParams``. Each table is built once per object, so a composite job (the
profile needs most of them) plans every shared input a single time. Any table
can be replaced with a stored copy (``use``), which is how the nightly batch
makes later jobs read what earlier jobs wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators import affinity, fund_types, performance, profile, scorecard, segments
from fundlens.operators.tables import written_once
from fundlens.params import RunParams
from fundlens.sources.tables import Sources, latest_customer_info


# Feature tables read by more than one downstream job.
SHARED_TABLES = frozenset({
    "daily_pnl", "period_return", "max_drawdown", "customer_info", "customer_segments",
    "weekly_position", "risk_tolerance", "fund_affinity", "stock_affinity", "tag_affinity",
    "latest_purchases", "preferred_fund_types", "behaviour_features", "holding_spells",
    "propensity_new_fund", "propensity_existing_fund", "profile_parts"})


class Features:
    def __init__(self, sources: Sources, params: RunParams,
                 tables: dict[str, DataFrame] | None = None, materialize: bool = False):
        self.src = sources
        self.p = params
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self.materialize = materialize

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a table once. With ``materialize`` the tables several jobs share
        are written to the shared folder when first used, so the branches of a
        composite job read them instead of recomputing them. That also keeps plans
        short: every task reports on all steps of its plan to the driver."""
        if name not in self._tables:
            df = build()
            if self.materialize and name in SHARED_TABLES:
                df = written_once(df, name.replace("_", "-"))
            self._tables[name] = df
        return self._tables[name]

    def use(self, name: str, df: DataFrame) -> None:
        self._tables[name] = df

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # performance
    @property
    def daily_pnl(self):
        return self._get("daily_pnl", lambda: performance.daily_pnl(
            self.src.security_pnl, self.p.daily_pnl_start, self.p.as_of))

    @property
    def period_return(self):
        return self._get("period_return", lambda: performance.period_return(
            self.daily_pnl, self.p.one_year_ago, self.p.as_of))

    @property
    def return_curve(self):
        return self._get("return_curve", lambda: performance.return_curve(
            self.daily_pnl, self.p.one_year_ago, self.p.as_of))

    @property
    def max_drawdown(self):
        return self._get("max_drawdown", lambda: performance.max_drawdown(
            self.return_curve, self.p.one_year_ago, self.p.as_of))

    @property
    def holding_spells(self):
        return self._get("holding_spells", lambda: performance.holding_spells(
            self.src.stock_holdings, self.p.one_year_ago, self.p.as_of))

    @property
    def holding_spells_by_customer(self):
        return self._get("holding_spells_by_customer",
                         lambda: performance.spells_by_customer(self.holding_spells))

    @property
    def holding_period(self):
        return self._get("holding_period", lambda: performance.holding_period(
            self.holding_spells, self.p.one_year_ago, self.p.as_of))

    @property
    def weekly_position(self):
        return self._get("weekly_position", lambda: performance.weekly_position(
            self.src.cust_assets, self.src.trade_calendar, self.p.weekly_position_start,
            self.p.as_of))

    @property
    def weekly_position_at_d(self):
        return performance.position_in_week_of(self.weekly_position, self.p.as_of)

    @property
    def trading_week_bounds(self):
        return self._get("trading_week_bounds", lambda: performance.trading_week_bounds(
            self.src.trade_calendar, self.p.as_of))

    # segments and risk
    @property
    def customer_info(self):
        return self._get("customer_info", lambda: latest_customer_info(
            self.src.cust_info, self.p.as_of, [
                "cust_status", "is_org", "open_date", "close_date", "education_level",
                "profession", "risk_tolerance", "max_net_asset"]))

    @property
    def stock_activity(self):
        return self._get("stock_activity", lambda: segments.stock_activity(
            self.src.stock_holdings, self.p.one_year_ago, self.p.as_of))

    @property
    def customer_segments(self):
        return self._get("customer_segments", lambda: segments.customer_segments(
            self.src.cust_info, self.src.fund_holdings, self.stock_activity, self.p.as_of,
            self.p.six_months_ago, self.p.one_year_ago, self.p.one_month_ago))

    @property
    def customer_segments_legacy(self):
        return self._get("customer_segments_legacy", lambda: segments.customer_segments_legacy(
            self.src.cust_info, self.src.fund_trades, self.stock_activity, self.p.as_of,
            self.p.one_month_ago))

    @property
    def risk_tolerance(self):
        return self._get("risk_tolerance", lambda: segments.risk_tolerance(
            self.max_drawdown, self.customer_segments, self.src.cust_info, self.p.as_of))

    @property
    def risk_tolerance_legacy(self):
        return self._get("risk_tolerance_legacy", lambda: segments.risk_tolerance_legacy(
            self.max_drawdown, self.customer_segments,
            segments.risk_label_from_customers(self.src.cust_info, self.p.as_of), self.p.as_of))

    @property
    def risk_tolerance_approx(self):
        return self._get("risk_tolerance_approx", lambda: segments.risk_tolerance_approx(
            self.max_drawdown, self.customer_segments, self.src.cust_info, self.p.as_of))

    # affinity
    @property
    def fund_affinity(self):
        return self._get("fund_affinity", lambda: affinity.fund_affinity(
            self.src.fund_holdings, self.p.as_of, self.p.days_100_ago))

    @property
    def fund_affinity_legacy(self):
        return self._get("fund_affinity_legacy", lambda: affinity.fund_affinity_legacy(
            self.src.fund_holdings, self.p.as_of, self.p.days_100_ago))

    @property
    def stock_affinity(self):
        return self._get("stock_affinity", lambda: affinity.stock_affinity(
            self.src.stock_holdings, self.src.cust_assets, self.p.as_of, self.p.days_100_ago))

    @property
    def stock_affinity_legacy(self):
        return self._get("stock_affinity_legacy", lambda: affinity.stock_affinity_legacy(
            self.src.stock_holdings, self.p.as_of, self.p.days_100_ago))

    @property
    def tag_affinity(self):
        return self._get("tag_affinity", lambda: affinity.tag_affinity(
            self.fund_affinity, self.stock_affinity, self.src.instrument_tags, self.p.as_of))

    @property
    def tag_affinity_legacy(self):
        return self._get("tag_affinity_legacy", lambda: affinity.tag_affinity(
            self.fund_affinity, self.stock_affinity, self.src.instrument_tags, self.p.as_of,
            stop_tags=affinity.LEGACY_STOP_TAGS))

    @property
    def tag_affinity_unfiltered(self):
        return self._get("tag_affinity_unfiltered", lambda: affinity.tag_affinity(
            self.fund_affinity, self.stock_affinity, self.src.instrument_tags, self.p.as_of,
            stop_tags=None))

    @property
    def tag_dictionary(self):
        return self._get("tag_dictionary", lambda: affinity.tag_dictionary(
            self.src.instrument_tags, self.p.as_of))

    @property
    def fund_type_dictionary(self):
        return self._get("fund_type_dictionary", lambda: affinity.fund_type_dictionary(
            self.src.fund_types, self.p.as_of))

    @property
    def instrument_tag_sets(self):
        return self._get("instrument_tag_sets", lambda: affinity.instrument_tag_sets(
            self.src.instrument_tags, self.p.as_of))

    # fund types
    @property
    def latest_purchases(self):
        return self._get("latest_purchases", lambda: fund_types.latest_purchases(
            self.src.fund_trades, self.p.as_of))

    @property
    def purchased_fund_types(self):
        return self._get("purchased_fund_types", lambda: fund_types.purchased_fund_types(
            self.latest_purchases, self.src.instrument_tags, self.src.fund_types, self.p.as_of))

    @property
    def held_fund_types(self):
        return self._get("held_fund_types", lambda: fund_types.held_fund_types(
            self.src.fund_holdings, self.src.instrument_tags, self.src.fund_types, self.p.as_of))

    @property
    def suitable_fund_type(self):
        return self._get("suitable_fund_type", lambda: fund_types.suitable_fund_type(
            self.weekly_position, self.period_return, self.risk_tolerance,
            self.src.index_returns, self.p.benchmark, self.p.as_of))

    @property
    def preferred_fund_types(self):
        return self._get("preferred_fund_types", lambda: fund_types.preferred_fund_types(
            self.held_fund_types, self.suitable_fund_type, self.p.as_of))

    @property
    def seen_funds(self):
        """Pairs of a customer and a fund that the customer has bought or holds."""
        return self._get("seen_funds", lambda: self.latest_purchases.select("uid", "fund_code").unionByName(
            fund_types.held_funds_on(self.src.fund_holdings, self.p.as_of)).distinct())

    @property
    def unseen_fund_candidates(self):
        return self._get("unseen_fund_candidates", lambda: fund_types.unseen_fund_candidates(
            self.preferred_fund_types, self.latest_purchases, self.src.fund_holdings,
            self.src.instrument_tags, self.src.fund_types, self.p.as_of))

    # scorecards
    @property
    def behaviour_features(self):
        return self._get("behaviour_features", lambda: scorecard.behaviour_features(
            self.src.fund_trades, self.src.bank_transfers, self.src.app_clicks, self.p.as_of,
            self.p.three_months_ago, self.p.days_14_ago, self.p.days_7_ago))

    @property
    def assets_on_d(self):
        return self._get("assets_on_d", lambda: scorecard.assets_on(
            self.src.cust_assets, self.p.as_of))

    @property
    def customer_holding_days(self):
        return self._get("customer_holding_days", lambda: scorecard.customer_holding_days(
            self.holding_spells))

    def _propensity(self, card, segments_table=None, category=None, with_init_date=True):
        return scorecard.propensity(
            card, self.customer_info, segments_table if segments_table is not None
            else self.customer_segments, self.behaviour_features, self.weekly_position_at_d,
            self.assets_on_d, self.period_return, self.max_drawdown, self.customer_holding_days,
            self.p.as_of, category=category, with_init_date=with_init_date)

    @property
    def propensity_new_fund(self):
        return self._get("propensity_new_fund", lambda: self._propensity(scorecard.NEW_FUND))

    @property
    def propensity_existing_fund(self):
        return self._get("propensity_existing_fund",
                         lambda: self._propensity(scorecard.EXISTING_FUND))

    @property
    def propensity_new_fund_legacy(self):
        return self._get("propensity_new_fund_legacy", lambda: self._propensity(
            scorecard.NEW_FUND_LEGACY, with_init_date=False,
            category=scorecard.category_holders(self.src.fund_holdings,
                                                self.src.instrument_tags, self.p.as_of)))

    @property
    def propensity_existing_fund_legacy(self):
        return self._get("propensity_existing_fund_legacy", lambda: self._propensity(
            scorecard.EXISTING_FUND_LEGACY, with_init_date=False))

    @property
    def scorecard_band_report(self):
        return self._get("scorecard_band_report", lambda: scorecard.band_report({
            "new": (scorecard.NEW_FUND, self.propensity_new_fund),
            "existing": (scorecard.EXISTING_FUND, self.propensity_existing_fund)}))

    # profile
    @property
    def profile_parts(self):
        return self._get("profile_parts", lambda: profile.profile_parts(
            self.tag_affinity, self.tag_dictionary, self.preferred_fund_types,
            self.holding_period, self.propensity_new_fund, self.purchased_fund_types,
            self.fund_type_dictionary))

    @property
    def customer_profile(self):
        return self._get("customer_profile", lambda: profile.customer_profile(self.profile_parts, self.p.as_of))

    @property
    def customer_feature_wide(self):
        return self._get("customer_feature_wide", lambda: profile.customer_feature_wide(
            self.customer_segments, self.period_return, self.max_drawdown, self.holding_period,
            self.weekly_position_at_d, self.risk_tolerance, self.propensity_new_fund,
            self.propensity_existing_fund))

    @property
    def segment_mix_report(self):
        return self._get("segment_mix_report", lambda: profile.segment_mix_report(
            self.customer_segments, self.risk_tolerance, self.period_return, self.max_drawdown))

    @property
    def best_tag_per_customer(self):
        return self._get("best_tag_per_customer",
                         lambda: profile.best_tag_per_customer(self.tag_affinity))
