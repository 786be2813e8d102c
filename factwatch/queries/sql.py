"""DuckDB SQL fragments used to define the queries' expected results.

They deliberately reimplement the business rules and share no code with the Spark implementation.
"""

PLATFORMS = (
    "['facebook', 'twitter', 'youtube', 'google_ads', 'tiktok',"
    " 'pinterest', 'bing', 'amazon', 'twitch', 'dv']"
)
IS_LISTED = f"coalesce(list_contains({PLATFORMS}, plataforma), false)"

FIRST_DAY = "DATE '2024-10-01'"
LAST_DAY = "DATE '2025-03-31'"
IN_SEASON = f"BETWEEN {FIRST_DAY} AND {LAST_DAY}"

LOG_KEY = "data, dataset, tabela, plataforma"
LOG_RESULTS = (
    "total_custo, total_custo_dia_anterior, diferenca_percentual,"
    " qtd, status_date, status, datas_faltantes"
)
LOG_COLUMNS = f"{LOG_KEY}, {LOG_RESULTS}, created_at"


def amount(cost: str) -> str:
    """Build SQL that parses a string or numeric cost as a decimal, or NULL if invalid."""
    text = f"trim(CAST({cost} AS VARCHAR), ' ')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DECIMAL(18, 6)), NULL)"


def strict_date(text: str) -> str:
    """Build SQL that parses a strict YYYY-MM-DD string as a date, or NULL if invalid."""
    parsed = f"TRY_CAST({text} AS DATE)"
    return f"if(length({text}) = 10 AND CAST({parsed} AS VARCHAR) = {text}, {parsed}, NULL)"


def local_date(timestamp: str) -> str:
    """Build SQL that converts a UTC timestamp to a date in the business time zone."""
    return f"CAST(timezone('America/Sao_Paulo', timezone('UTC', {timestamp})) AS DATE)"


def dates(start: str, end: str) -> str:
    """Build SQL for the list of dates from `start` to `end`, inclusive."""
    return f"CAST(generate_series({start}, {end}, INTERVAL 1 DAY) AS DATE[])"


def status(
    total: str, previous: str, low_percent: str = "5", high_percent: str = "150"
) -> str:
    """Build the CASE expression that derives a status from the current and previous totals."""
    return f"""CASE
        WHEN coalesce({total}, 0) = 0 THEN 'VALOR ZERADO'
        WHEN {total} < 0 THEN 'VALOR NEGATIVO (ERRO)'
        WHEN 100 * {total} < {low_percent} * {previous} THEN 'ABAIXO DE 5%'
        WHEN 100 * {total} > {high_percent} * {previous} THEN 'CRESCIMENTO ANORMAL >150%'
        ELSE 'OK' END"""


def percent_change(total: str, previous: str) -> str:
    """Build SQL for the unrounded percent change from `previous` to `total`."""
    return f"CAST({total} - {previous} AS DOUBLE) * 100 / CAST(nullif({previous}, 0) AS DOUBLE)"


def cost_columns(low_percent: str = "5", high_percent: str = "150") -> str:
    """Build SQL for the log's cost columns from `total` and `previous`.

    The percent change is rounded to two decimal places using integer arithmetic.
    """
    change = "CAST((total - previous) * 1000000 AS HUGEINT)"
    baseline = "CAST(nullif(previous, 0) * 1000000 AS HUGEINT)"
    basis_points = f"(20000 * abs({change}) + abs({baseline})) // (2 * abs({baseline}))"
    return f"""
        CAST(round(total, 2) AS DOUBLE) AS total_custo,
        CAST(round(previous, 2) AS DOUBLE) AS total_custo_dia_anterior,
        sign({change}) * sign({baseline}) * ({basis_points}) / 100 AS diferenca_percentual,
        {status("total", "previous", low_percent, high_percent)} AS status"""


def gap_columns(start: str, end: str, present_dates: str = "present") -> str:
    """Build SQL for the log's missing-date columns over `start`..`end`, given the dates present."""
    is_missing = f"NOT list_contains(coalesce({present_dates}, []), d)"
    missing_dates = f"[CAST(d AS VARCHAR) FOR d IN {dates(start, end)} IF {is_missing}]"
    return f"""
        CAST(len({missing_dates}) AS INTEGER) AS qtd,
        if(len({missing_dates}) = 0, 'SUCESS', 'ERROR') AS status_date,
        {missing_dates} AS datas_faltantes"""


def day_over_day(
    keys: str, source: str = "checked", measures: str = "count(*) AS n_lines"
) -> str:
    """Build the CTEs for a day-over-day comparison.

    `totals` aggregates `total` per key and day; `compared` adds `previous` and `status`.
    """
    return f"""
    totals AS (SELECT {keys}, data, sum(amount) AS total, {measures} FROM {source} GROUP BY ALL),
    compared AS (
        SELECT *, {status("total", "previous")} AS status
        FROM totals
        LEFT JOIN (SELECT {keys}, data + 1 AS data, total AS previous FROM totals)
            USING ({keys}, data)
    )"""


def merged_log(source: str) -> str:
    """Build a query for the contents of `qa_log` after upserting the `source` table's rows."""
    return f"""
    SELECT {LOG_COLUMNS} FROM qa_log ANTI JOIN {source} USING ({LOG_KEY})
    UNION ALL
    SELECT {LOG_COLUMNS} FROM {source} LEFT JOIN (SELECT {LOG_KEY} FROM qa_log) USING ({LOG_KEY})"""


SEASON_DAYS = f"(SELECT unnest({dates(FIRST_DAY, LAST_DAY)}) AS data)"

CHECKED_CTE = f"""
    checked AS (
        SELECT *, {amount("custo")} AS amount FROM ad_costs WHERE data IS NOT NULL AND {IS_LISTED}
    ),
    campaign_lines AS (SELECT * FROM checked WHERE campaign_id IS NOT NULL)"""

CALENDARS_CTE = """
    calendars AS (
        SELECT source_id, list(DISTINCT data) AS present
        FROM ad_costs WHERE data IS NOT NULL GROUP BY ALL
    )"""

TICKS_CTE = f"""
    ticks AS (
        SELECT DISTINCT tick_id, ts, plataforma, campaign_id, {amount("custo")} AS amount
        FROM spend_ticks WHERE ts IS NOT NULL AND {IS_LISTED}
    )"""

CURRENT_LOG_CTE = f"""
    current_log AS (
        SELECT *, {strict_date("data")} AS day, coalesce(status <> 'OK', false) AS is_alert
        FROM qa_log
        WHERE plataforma IS NOT NULL AND {strict_date("data")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {LOG_KEY} ORDER BY created_at DESC) = 1
    )"""

EXPORTS_CTE = f"""
    documents AS (SELECT *, TRY_CAST(raw_line AS JSON) AS doc FROM export_lines),
    fields AS (
        SELECT file_name, line_no, json_type(doc) AS kind,
            {strict_date("(doc ->> 'data')")} AS data,
            if(json_type(doc -> 'plataforma') = 'VARCHAR', doc ->> 'plataforma', NULL)
                AS plataforma,
            doc ->> 'custo' AS cost, {amount("(doc ->> 'custo')")} AS amount
        FROM documents
    ),
    exports AS (
        SELECT *, CASE
            WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN data IS NULL THEN 'bad_date'
            WHEN cost IS NOT NULL AND amount IS NULL THEN 'bad_cost'
            ELSE 'loaded' END AS outcome
        FROM fields
    )"""
