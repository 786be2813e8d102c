"""Data quality gates that persist their results and raise on failure, so the scheduler alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from factwatch.errors import AlertError, UnreadableCostError
from factwatch.functions.periods import LOOKBACK_DAYS, Period, parse_date
from factwatch.functions.status import is_alert
from factwatch.operators.coverage import PASS, table_verdicts
from factwatch.plans.repeatable import overwrite_days
from factwatch.sources.facts import FactTable
from factwatch.sources.schemas import (
    LOG_SCHEMA,
    LOG_KEY,
    conform_to_schema,
    with_log_names,
)
from factwatch.sources.stored import (
    DAY_PARTITION_COLUMN,
    DEFAULT_PARTITION,
    StoredTable,
)
from factwatch.sources.workspace import work_folder

# Maximum number of evidence rows a gate prints, alerts first.
PREVIEW_ROWS = 40


def require_no_alerts(
    log: DataFrame, day: date | str | None = None, evidence_path: str | None = None
) -> None:
    """Persist all log rows for a day (the latest by default) and raise if any is an alert.

    The rows overwrite that day in the table at `evidence_path`, which defaults to a new table in
    the shared folder. The path and counts are printed before raising. A day with no log rows
    passes; use `require_healthy_tables` to detect missing days.
    """
    log = conform_to_schema(with_log_names(log), LOG_SCHEMA)
    day = log.agg(F.max("data")).first()[0] if day is None else str(parse_date(day))
    rows = log.filter(col("data") == day)
    _run_gate(
        rows.withColumn("is_alert", is_alert(col("status"))),
        day,
        LOG_KEY,
        evidence_path,
    )


def require_healthy_tables(
    costs: DataFrame,
    registry: DataFrame,
    day: date | str,
    watched_since: date | str | None = None,
    evidence_path: str | None = None,
) -> None:
    """Raise if any enabled table has no data for `day`, a cost alert on it, or a recent gap.

    Dates before `watched_since` do not count as gaps. Every table's result is stored as evidence.
    """
    period = Period.of(day).looking_back(LOOKBACK_DAYS)
    if watched_since is not None:
        period = Period(max(period.start, parse_date(watched_since)), period.end)
    results = table_verdicts(costs, registry, period).filter(col("data") == period.end)
    results = results.withColumn("is_alert", col("verdict") != PASS)
    _run_gate(results, str(period.end), ("source_id",), evidence_path)


def require_parseable_costs(facts: FactTable, period: Period | None = None) -> None:
    """Raise with an example value if any checked line has a non-numeric cost."""
    line = facts.unreadable_lines(period).select("data", "plataforma", "custo").first()
    if line is not None:
        raise UnreadableCostError(
            f"{facts.name} has the unreadable cost {line.custo!r}"
            f" for {line.plataforma} on {line.data}"
        )


def read_evidence(
    spark: SparkSession, evidence_path: str, day: date | str
) -> DataFrame:
    """Read a gate's evidence for a day, adding that day's `n_rows` and `n_alerts` to each row."""
    rows = StoredTable(spark, evidence_path).read([parse_date(day)])
    counts = rows.agg(*_row_and_alert_counts()).first().asDict()
    return rows.withColumns({name: lit(n).cast("long") for name, n in counts.items()})


def _run_gate(
    rows: DataFrame, day: str | None, sort_by: tuple[str, ...], path: str | None
) -> None:
    spark = rows.sparkSession
    evidence = StoredTable(
        spark, path or work_folder(spark, "evidence"), rows.schema, DAY_PARTITION_COLUMN
    )
    overwrite_days(evidence, [day], rows)
    stored = evidence.read([day, DEFAULT_PARTITION]).filter(col("data") == day)
    n_rows, n_alerts = stored.agg(*_row_and_alert_counts()).first()
    stored.orderBy(desc("is_alert"), *sort_by).show(PREVIEW_ROWS, truncate=False)
    print(
        f"{day}: {n_alerts} alerts in {n_rows} rows, all of them stored in {evidence.path}"
    )
    if n_alerts:
        raise AlertError


def _row_and_alert_counts() -> list[Column]:
    return [count("*").alias("n_rows"), count_if("is_alert").alias("n_alerts")]
