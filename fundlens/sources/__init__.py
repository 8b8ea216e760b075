"""Typed readers for the brokerage source tables."""

from fundlens.sources.tables import Sources, latest_version

__all__ = ["Sources", "latest_version"]
