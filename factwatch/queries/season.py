"""The reporting season and table helpers shared by the built-in queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from factwatch.functions.periods import Period
from factwatch.plans.log_table import import_history, open_log
from factwatch.sources.facts import FactTable
from factwatch.sources.stored import StoredTable
from factwatch.sources.tables import read_table
from factwatch.sources.workspace import work_folder

SEASON = Period(date(2024, 10, 1), date(2025, 3, 31))

# UTC timestamp of the morning run that checks the last day of the season.
CLOSING_RUN = datetime(2025, 4, 1, 9)

DATASET = "midia"
COST_TABLE = "ad_costs"


def cost_facts(spark: SparkSession, data_dir: str) -> FactTable:
    """Load the full cost table as a `FactTable`, using its dataset and table name in the log."""
    return FactTable(read_table(spark, data_dir, COST_TABLE), DATASET, COST_TABLE)


def create_empty_log(spark: SparkSession) -> StoredTable:
    """Create an empty log in the shared work directory."""
    return open_log(spark, work_folder(spark, "log"))


def create_log_with_history(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a log in the shared work directory, seeded from `qa_log`."""
    log = create_empty_log(spark)
    import_history(log, read_table(spark, data_dir, "qa_log"))
    return log
