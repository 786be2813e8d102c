"""Small edge-case tables covering threshold values, ties, nulls, duplicates and boundary dates.

All rows, including the malformed strings, are synthetic test data.
"""

import json
from datetime import date, datetime, time, timedelta
from random import Random

NAN, INF = float("nan"), float("inf")

DAYS = [
    date.fromisoformat(start) + timedelta(days=offset)
    for start, n_days in [
        ("2024-09-28", 16),
        ("2024-11-29", 23),
        ("2024-12-30", 4),
        ("2025-01-17", 5),
        ("2025-02-26", 14),
        ("2025-03-29", 5),
    ]
    for offset in range(n_days)
    if offset != 6
]
OUTLIER_DAYS = [None, date(1970, 1, 1), date(2024, 9, 1), date(2034, 12, 28)]
UNLISTED_PLATFORMS = [
    "Bing",
    " dv\t",
    "dv\xa0",
    "ti\N{KELVIN SIGN}tok",
    "radio",
    "",
    None,
]
PLATFORMS = ["bing"] * 9 + ["dv"] * 5 + ["twitch", *UNLISTED_PLATFORMS]
COSTS = ["100"] * 8 + [
    "150",
    "150.000001",
    "5",
    "4.999999",
    "95",
    "0",
    "-100",
    "0.1",
    "0.2",
    "0.3",
]
EDGE_CASE_COSTS = [None, "", "NaN", "12,30", " 12.30 ", "+12"]
EDGE_CASE_COSTS += ["1.2E3", "1e12", "0.0000005", "1.005", "\t1"]
NUMBERS = [
    100.0,
    100.0,
    150.0,
    105.0,
    50.0,
    5.0,
    4.99,
    0.1,
    0.0,
    -100.0,
    1e12,
    NAN,
    INF,
    None,
]
STATUSES = ["OK"] * 3 + ["VALOR ZERADO", "ABAIXO DE 5%", "CRESCIMENTO ANORMAL >150%"]
STATUSES += ["ok", "OK ", None]
BAD_DATES = [
    "2024-02-30",
    "10/12/2024",
    "2024-12-1",
    "2024-12-10 ",
    "2024-12-10T00",
    "",
    "ontem",
]

# A three-node cycle with a chain of descendants, a self-reference, and an unknown parent.
PARENTS = {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 6, 7: 99, 8: None}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "ad_costs": _with_duplicates(rng, _random_costs(rng)),
        "spend_ticks": _with_duplicates(
            rng, [_random_tick(rng, i) for i in range(900)]
        ),
        "export_lines": [_random_export_line(rng, i) for i in range(300)],
        "campaigns": [_random_campaign(rng, i) for i in range(1, 10)],
        "monitored_tables": [_table(rng, source_id) for source_id in PARENTS],
        "qa_log": _with_duplicates(rng, _random_log(rng, 700)),
        "qa_log_staged": _with_duplicates(rng, _random_log(rng, 250)),
        "run_requests": [_random_request(rng, i) for i in range(250)],
        "spend_reviews": [_random_review(rng, i) for i in range(300)],
        "orders": _random_facts(rng, "o_orderdate", "o_orderpriority", "o_totalprice"),
        "lineitem": _random_facts(rng, "l_shipdate", "l_returnflag", "l_extendedprice"),
        "events": _random_facts(rng, "ts", "event_type", "value"),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 12)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random, day: date) -> datetime:
    hour = rng.choice([0, 2, 3, 5, 9, 23])
    return datetime.combine(day, time(hour)) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )


def _table_name(source_id: int) -> dict:
    return {
        "dataset": ["varejo", "Varejo"][source_id % 2],
        "tabela": f"custos_{source_id // 2}",
    }


def _random_costs(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(1500):
        day = rng.choice(DAYS + OUTLIER_DAYS)
        line = {
            "line_id": rng.randrange(4000),
            "source_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 50]),
            "data": day,
            "plataforma": rng.choice(PLATFORMS),
            "campaign_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 77, None]),
            "impressions": rng.choice([1000, 1500, 50, 0, -5, None]),
            "click_count": rng.choice([20, 30, 1, 0, None]),
        }
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            load_date = (day or DAYS[0]) + timedelta(
                days=rng.choice([-1, 1, 1, 1, 2, 3, 40, 95])
            )
            row = {**line, "loaded_at": _random_timestamp(rng, load_date)}
            row["custo"] = rng.choice(COSTS * 3 + EDGE_CASE_COSTS)
            rows_by_key[row["line_id"], row["loaded_at"]] = row
    return list(rows_by_key.values())


def _random_tick(rng: Random, tick_id: int) -> dict:
    event_time = _random_timestamp(rng, rng.choice(DAYS[-18:]))
    event_time += timedelta(seconds=rng.choice([0, 0, 7]))
    return {
        "tick_id": tick_id,
        "ts": event_time if tick_id % 40 else None,
        "plataforma": rng.choice(PLATFORMS),
        "custo": rng.choice(NUMBERS),
        "campaign_id": rng.choice([1, 2, 2, 3, 3, 4, 88, None]),
        "received_at": event_time,
    }


def _random_export_line(rng: Random, index: int) -> dict:
    days = [f"2025-03-{day}" for day in (28, 30, 31)] * 6 + ["2025-04-01"] * 6
    fields = {
        "data": rng.choice([*days, *BAD_DATES, 20250401, None]),
        "plataforma": rng.choice([*PLATFORMS, 7, ["bing"]]),
        "custo": rng.choice(
            [*COSTS, *EDGE_CASE_COSTS, 100, 12.5, 1e-7, 1e13, True, {"valor": 1}, []]
        ),
        "Custo": "ignored",
    }
    selected_fields = rng.sample(list(fields), rng.choice([3, 4, 4, 4]))
    text = json.dumps({name: fields[name] for name in selected_fields})
    malformed_lines = [
        text[:-1],
        text + text,
        text + " x",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    raw_line = rng.choice(
        [text] * 30 + [f" {text} ", *malformed_lines, "", "null", "7"]
    )
    position = {"file_name": f"export_{index % 3}.jsonl", "line_no": index // 3 + 1}
    return {**position, "raw_line": raw_line}


def _random_campaign(rng: Random, campaign_id: int) -> dict:
    start, end = rng.choices(DAYS + OUTLIER_DAYS * 6, k=2)
    return {
        "campaign_id": campaign_id,
        "source_id": 1,
        "start_date": start,
        "end_date": end,
    }


def _table(rng: Random, source_id: int) -> dict:
    return {
        "source_id": source_id,
        **_table_name(source_id),
        "parent_id": PARENTS[source_id],
        "enabled": {6: False, 7: None}.get(source_id, True),
        "plataformas": {2: ["bing", "bing", None, "radio", ""], 5: []}.get(source_id),
        "lookback_days": {2: 0, 3: -4, 4: 400}.get(source_id),
        "low_percent": rng.choice([None, 0, 50]),
        "high_percent": rng.choice([None, 100, 200]),
    }


def _random_log(rng: Random, max_rows: int) -> list[dict]:
    rows_by_key = {}
    date_strings = [str(day) for day in DAYS[13:30]] + ["2025-01-20"]
    missing_date_choices = [*date_strings, "2024-11-10", *BAD_DATES, None]
    for _ in range(max_rows):
        table_names = [
            _table_name(1),
            _table_name(2),
            _table_name(8),
            {"dataset": "midia", "tabela": "ad_costs"},
        ]
        key = {
            "data": rng.choice(date_strings * 4 + BAD_DATES),
            **rng.choice(table_names),
            "plataforma": rng.choice(["bing"] * 5 + ["dv"] * 3 + ["Bing", None]),
            "created_at": f"2024-12-{rng.choice([11, 12, 21])} 09:00:00",
        }
        missing_dates = rng.choices(missing_date_choices, k=rng.randrange(4))
        results = {
            "total_custo": rng.choice(NUMBERS),
            "total_custo_dia_anterior": rng.choice(NUMBERS),
            "diferenca_percentual": rng.choice(
                [0.0, 0.5, 0.51, 50.0, -95.0, NAN, None]
            ),
            "qtd": rng.choice([0, len(missing_dates), len(missing_dates), None]),
            "status_date": rng.choice(["SUCESS", "SUCESS", "ERROR", "error", None]),
            "status": rng.choice(STATUSES),
            "datas_faltantes": rng.choice([missing_dates, missing_dates, None]),
        }
        rows_by_key[tuple(key.values())] = {
            **key,
            **rng.choice([results] * 2 + [{"total_custo": NAN}]),
        }
    return list(rows_by_key.values())


def _random_request(rng: Random, request_id: int) -> dict:
    day = rng.choice(DAYS)

    def random_date_bound(offsets: list[int]) -> str | None:
        date_string = str(day + timedelta(days=rng.choice(offsets)))
        edge_cases = [f" {date_string} ", "  ", None, None, rng.choice(BAD_DATES)]
        return rng.choice([date_string] * 20 + edge_cases)

    return {
        "request_id": request_id,
        "source_id": rng.choice([1, 1, 2, 3, 6, 8, 50]),
        "requested_at": _random_timestamp(rng, day + timedelta(days=1)),
        "start_date": random_date_bound([-9, -2, -1, 0, 0, 1]),
        "end_date": random_date_bound([-1, 0, 0, 1, 3]),
        "reprocessamento": rng.choice([True, True, False, None]),
        "lookback_days": rng.choice([None] * 6 + [0, 0, 1, 90, -1, 2**31 - 1]),
    }


def _random_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "campaign_id": rng.choice([1, 2, 3, 88]),
        "data": rng.choice(DAYS),
        "is_incident": rng.choice([True, False, None]),
        "reviewed_at": datetime(2025, 4, rng.choice([10, 11])),
    }


def _random_facts(
    rng: Random, timestamp_col: str, entity_col: str, metric_col: str
) -> list[dict]:
    days = rng.choices(DAYS + OUTLIER_DAYS, k=200)
    return [
        {
            timestamp_col: day and _random_timestamp(rng, day),
            entity_col: rng.choice(["A", "A", "a", "", None]),
            metric_col: rng.choice(NUMBERS),
        }
        for day in days
    ]
