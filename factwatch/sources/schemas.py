"""Explicit schemas for streaming sources and tables persisted between runs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from factwatch.errors import SchemaError

TABLE_NAME_COLUMNS = ("dataset", "tabela")
LOG_KEY = ("data", *TABLE_NAME_COLUMNS, "plataforma")

LOG_SCHEMA = """
    data string, dataset string, tabela string, plataforma string,
    total_custo double, total_custo_dia_anterior double, diferenca_percentual double,
    qtd int, status_date string, status string, datas_faltantes array<string>, created_at string
"""
LOG_COLUMNS = tuple(column.split()[0] for column in LOG_SCHEMA.split(","))
LOG_RESULTS = tuple(
    name for name in LOG_COLUMNS if name not in (*LOG_KEY, "created_at")
)

COSTS_SCHEMA = """
    line_id bigint, source_id bigint, data date, plataforma string, custo string,
    campaign_id bigint, ad_name string, impressions bigint, click_count bigint,
    loaded_at timestamp_ntz
"""

TICKS_SCHEMA = """
    tick_id bigint, ts timestamp_ntz, plataforma string, custo double, campaign_id bigint,
    received_at timestamp_ntz
"""

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"


def require_column(
    rows: DataFrame, table: str, name: str, *allowed_types: type[DataType]
) -> None:
    """Raise `SchemaError` unless the column exists and has one of the allowed types."""
    if name not in rows.columns:
        raise SchemaError(
            f"{table} has no column {name!r}, only {', '.join(rows.columns)}"
        )
    actual_type = rows.schema[name].dataType
    if not isinstance(actual_type, allowed_types):
        expected = " or ".join(dtype.typeName() for dtype in allowed_types)
        raise SchemaError(
            f"{table}.{name} is {actual_type.simpleString()}, not {expected}"
        )


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Validate column names and types, then select them in schema order without casting."""
    expected = as_struct(schema)
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return (
        rows
        if rows.columns == expected.names
        else rows.select(*map(quoted, expected.names))
    )


def with_log_names(rows: DataFrame) -> DataFrame:
    """Rename the legacy log column `table` to `tabela`, unless `tabela` already exists."""
    return (
        rows if "tabela" in rows.columns else rows.withColumnRenamed("table", "tabela")
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
