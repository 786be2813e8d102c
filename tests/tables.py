"""Helpers for building small input tables. Columns omitted from a row default to null."""

from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from factwatch.sources import schemas

SCHEMAS = {
    "ad_costs": schemas.COSTS_SCHEMA,
    "spend_ticks": schemas.TICKS_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "qa_log": schemas.LOG_SCHEMA,
    "qa_log_staged": ",".join(reversed(schemas.LOG_SCHEMA.split(","))),
    "campaigns": "campaign_id bigint, source_id bigint, start_date date, end_date date",
    "monitored_tables": """
        source_id bigint, dataset string, tabela string, parent_id bigint, enabled boolean,
        plataformas array<string>, lookback_days int, low_percent int, high_percent int""",
    "run_requests": """
        request_id bigint, source_id bigint, requested_at timestamp_ntz, start_date string,
        end_date string, reprocessamento boolean, lookback_days int""",
    "spend_reviews": """
        review_id bigint, campaign_id bigint, data date, is_incident boolean,
        reviewed_at timestamp_ntz""",
    "orders": "o_orderdate timestamp_ntz, o_orderpriority string, o_totalprice double",
    "lineitem": "l_shipdate timestamp_ntz, l_returnflag string, l_extendedprice double",
    "events": "ts timestamp_ntz, event_type string, value double",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_ids = count(1_000_000)


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a table name in `SCHEMAS` or a DDL string."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_table(path: Path, schema: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def cost_row(
    day: date | str, custo: object, plataforma: str | None = "bing", **columns
) -> dict:
    """Build a cost row, by default for source 1 and campaign 1, loaded at 05:00 the next day."""
    day = date.fromisoformat(str(day))
    return {
        "line_id": next(_ids),
        "source_id": 1,
        "campaign_id": 1,
        "data": day,
        "plataforma": plataforma,
        "custo": None if custo is None else str(custo),
        "loaded_at": datetime.combine(day + timedelta(days=1), time(5)),
        **columns,
    }


def tick_row(event_time: str, custo: float | None, **columns) -> dict:
    """Build a spend tick row, by default for campaign 1 on bing."""
    ts = datetime.fromisoformat(event_time)
    base_fields = {"tick_id": next(_ids), "ts": ts, "received_at": ts, "custo": custo}
    return {**base_fields, "plataforma": "bing", "campaign_id": 1, **columns}


def log_row(day: str, plataforma: str | None = "bing", **columns) -> dict:
    """Build a QA log row, by default for midia.ad_costs with status OK."""
    key = {
        "data": day,
        "dataset": "midia",
        "tabela": "ad_costs",
        "plataforma": plataforma,
    }
    return {**key, "status": "OK", "created_at": "2025-01-01 09:00:00", **columns}
