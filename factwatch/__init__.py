"""factwatch: a data-quality monitor for daily fact tables, on Spark."""

from factwatch.errors import AlertError, MonitorError
from factwatch.functions.periods import Period
from factwatch.functions.status import Limits
from factwatch.operators.gaps import gap_record
from factwatch.operators.log_rows import cost_qa
from factwatch.plans.gates import require_no_alerts
from factwatch.plans.log_table import merge_staged, open_log
from factwatch.plans.monitor import Run, run_monitor
from factwatch.sources.catalog_log import CatalogLog
from factwatch.sources.facts import FactTable

__all__ = [
    "AlertError",
    "CatalogLog",
    "FactTable",
    "Limits",
    "MonitorError",
    "Period",
    "Run",
    "cost_qa",
    "gap_record",
    "merge_staged",
    "open_log",
    "require_no_alerts",
    "run_monitor",
]
