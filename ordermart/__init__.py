"""Sales-mart jobs for subscription orders, written with the PySpark DataFrame API."""

from ordermart.period import Period
from ordermart.plans.mart import MartPlan
from ordermart.rules import Rules
from ordermart.sources.catalog import SourceError, Sources

__all__ = ["MartPlan", "Period", "Rules", "SourceError", "Sources"]
