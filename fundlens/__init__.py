"""Investor profiling and fund-marketing features on Spark.

The package turns brokerage facts (daily security profit and loss, asset
snapshots, fund and stock holdings, fund orders, bank transfers and app clicks)
into customer features: returns, drawdown, holding period, stock position,
segments, risk tolerance, instrument and tag preference, suitable fund types,
purchase-propensity scorecards and one combined profile per customer.

Every feature job is a plain function from DataFrames to a DataFrame that takes
the business date ``as_of`` explicitly (see :class:`fundlens.params.RunParams`);
nothing reads the clock.
"""

from fundlens.params import RunParams

__all__ = ["RunParams"]
