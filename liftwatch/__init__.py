"""Experiment analysis, product reports and anomaly alerts for an app with a news feed and a messenger."""

from liftwatch.periods import Period
from liftwatch.session import get_session
from liftwatch.sources.tables import Warehouse

__all__ = ["Period", "Warehouse", "get_session"]
