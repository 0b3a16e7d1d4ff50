"""Generate a small source dataset with a high proportion of edge cases.

All data is synthetic, including the corrupted text and the URLs.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridspark.sources import schemas
from gridspark.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
REGIONS = ["NSW1", "VIC1", "QLD1", "SA1", "LONE1", "ＮＳＷ１", "𝐍SW1"]
EDGE_CASE_REGIONS = [None, "", "nsw1", "NSW1 ", "a/b=c", "O'Hare"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-30 08:00:00",
    "2024/02/30 08:00:00",
    "2023/02/29 08:00:00",
    "2024/01/30 24:00:00",
    "2024/01/30 23:59:60",
    " 2024/01/30 08:00:00",
    "2024/01/30 08:00:00 ",
    "2024/01/30 08:00:00Z",
    "2024/01/30 08:00",
    "24/01/30 08:00:00",
    "２０２４/01/30 08:00:00",
]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
PRICES = [
    -1000.0,
    -0.125,
    -0.001,
    -0.0,
    0.0,
    0.125,
    1.005,
    57.25,
    300.0,
    300.00001,
    450.5,
    15000.0,
]
# These periods cross a DST gap, a year end, month ends, both time-of-use boundaries and a leap day.
PERIOD_STARTS = [
    datetime(2023, 10, 1, 1, 30),
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 1, 24, 23, 0),
    datetime(2024, 1, 31, 6, 0),
    datetime(2024, 1, 31, 23, 0),
    datetime(2024, 2, 1, 21, 0),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 1, 6, 0),
]
DOWNLOAD_TIMESTAMPS = [
    "2024-02-01T20:00:07",
    "2024-02-01T20:00:07.120000",
    "2024-02-01T20:30:00",
    "2024-02-29T13:20:00",
    "2024-03-01T08:00:00",
    "2024-03-01T20:00:00.000001",
]
HEADERS = [
    "REGION,SETTLEMENTDATE,TOTALDEMAND,RRP,PERIODTYPE",
    "SETTLEMENTDATE,RRP,REGION,TOTALDEMAND",
    '"REGION","SETTLEMENTDATE",TOTALDEMAND,RRP,"NOTE, FREE",PERIODTYPE,,RRP',
    "REGION,SETTLEMENTDATE,TOTALDEMAND,rrp, PERIODTYPE",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables to the folder as Parquet. Omitted tables are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all seven source tables."""
    rng = random.Random(seed)
    zones = ["East", "East", "East", "East", None, "Wide", "Wide"]
    catalog = [
        (code, f"Région {code}", zone, "Pool") for code, zone in zip(REGIONS, zones)
    ]
    return {
        "price_and_demand": _generate_archive(rng),
        "feed_responses": _responses(rng),
        "dispatch_prices": _generate_messages(rng),
        "trading_prices": _generate_trading_prices(rng),
        "load_plans": _generate_plans(rng),
        "region_catalog": [
            *catalog,
            ("IDLE1", None, "East", None),
            ("", "Blank", None, None),
        ],
        "price_history": _generate_history(rng),
    }


def _generate_feed_lines(
    rng: random.Random, region: str, start: datetime, minutes: int = 5
) -> list[tuple]:
    """Generate two hours of feed lines. Prices mostly repeat across regions and adjacent intervals."""
    lines = []
    for step in range(120 // minutes + 1):
        time = start + timedelta(
            minutes=minutes * step, seconds=rng.choice([0] * 12 + [1, 150])
        )
        unpadded = f"{time.year}/{time.month}/{time.day} {time.hour}:{time.minute}:{time.second}"
        timestamp = rng.choice([f"{time:%Y/%m/%d %H:%M:%S}", unpadded])
        shared_price = random.Random(f"{start} {step // 5}").choice(
            PRICES + PRICES[-3:] * 2
        )
        line = [
            region,
            timestamp,
            rng.choice([-50.0, 0.0, 1200.0, 1200.0, 2400.12345]),
            shared_price,
        ]
        if rng.random() < 0.3:
            line[3] = rng.choice([*PRICES, round(rng.uniform(-50, 350), 5)])
        for index, edge_cases in enumerate(
            [EDGE_CASE_REGIONS, INVALID_TIMESTAMPS, NOT_FINITE, NOT_FINITE]
        ):
            if rng.random() < 0.03:
                line[index] = rng.choice(edge_cases)
        period_type = rng.choice(["TRADE"] * 5 + [None, "", ' held, see "late bids"'])
        lines += [(*line, period_type)] * rng.choice([0, 1, 1, 1, 1, 2])
    return lines


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = []
    for region in REGIONS:
        for start in rng.sample(PERIOD_STARTS, 7):
            month = rng.choice([f"{start:%Y%m}"] * 8 + ["202312", "", "März/24"])
            for downloaded_at in rng.sample(
                [*DOWNLOAD_TIMESTAMPS, "1st of March"], rng.choice([1, 2, 5])
            ):
                lineage = (
                    region,
                    f"https://feed.example/{month}/{region}.csv",
                    downloaded_at,
                    month,
                )
                rows += [
                    (*line, *lineage)
                    for line in _generate_feed_lines(rng, region, start)
                ]
    rng.shuffle(rows)
    return rows


def _generate_response_body(rng: random.Random, region: str) -> str | None:
    header = rng.choice(HEADERS)
    newline = rng.choice(["\n", "\r\n"])
    column_names = (
        header.replace('"NOTE, FREE"', "NOTE").replace('"', "").upper().split(",")
    )

    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        should_quote = "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines = []
    for line in _generate_feed_lines(rng, region, rng.choice(PERIOD_STARTS)):
        record = dict(zip(HEADERS[0].split(","), line))
        lines.append(
            ",".join(
                format_csv_field(record.get(name.strip(), "x,y"))
                for name in column_names
            )
        )
    lines += ["", " ", region, f"{region},,N/A,1e999", ",,1d,+.5e1"]
    rng.shuffle(lines)
    body = (
        rng.choice(["", "\ufeff"])
        + newline.join([header, *lines])
        + rng.choice(["", newline])
    )
    too_wide = body + newline + "," * len(column_names)
    invalid_bodies = [
        None,
        "",
        header,
        header + newline,
        "\n" + body,
        too_wide,
        "<html>\n<p>Sorry, down",
    ]
    return body if rng.random() < 0.65 else rng.choice(invalid_bodies)


def _responses(rng: random.Random) -> list[tuple]:
    ids = iter(rng.sample(range(-500, 500), 1000))
    fetch_times = [
        datetime(2023, 10, 1, 2, 30),
        *map(datetime.fromisoformat, DOWNLOAD_TIMESTAMPS),
    ]
    return [
        (
            next(ids),
            region,
            month,
            f"https://feed.example/{month}/{region}/file.csv?a=%20 b",
            rng.choice(fetch_times),
            rng.choice([200] * 9 + [None, 206, 404]),
            _generate_response_body(rng, region),
        )
        for month in ["202311", "202312", "202401", "202402", "202403", "", "März/24"]
        for region in [*REGIONS, "", "a/b=c"]
        for _ in range(rng.choice([0, 1, 2, 4]))
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    ids = iter(rng.sample(range(10_000), 10_000))
    rows = []
    for region in REGIONS * 2:
        for start in rng.sample(PERIOD_STARTS, 5):
            on_time = [
                start + timedelta(hours=-10, minutes=minutes)
                for minutes in (20, 75, 135)
            ]
            publish_times = [
                *on_time,
                *map(datetime.fromisoformat, DOWNLOAD_TIMESTAMPS),
            ]
            for line in _generate_feed_lines(rng, region, start):
                rows += [(next(ids), *line, rng.choice(publish_times))] * rng.choice(
                    [1, 1, 1, 3]
                )
    rng.shuffle(rows)
    return rows


def _generate_trading_prices(rng: random.Random) -> list[tuple]:
    return [
        (code, timestamp, price, rng.choice([*DOWNLOAD_TIMESTAMPS, "unknown"]))
        for region in REGIONS * 2
        for start in rng.sample(PERIOD_STARTS, 5)
        for code, timestamp, _, price, _ in _generate_feed_lines(
            rng, region, start, minutes=30
        )
    ]


def _generate_history(rng: random.Random) -> list[tuple]:
    """Generate a few hours per day, with one long gap. One region has too few days for seasonality."""
    return [
        (*line[:4], rng.choice(DOWNLOAD_TIMESTAMPS))
        for region, num_days in zip(REGIONS, [1100, 900, 300])
        for day in range(num_days)
        if not 400 < day < 440
        for line in _generate_feed_lines(
            rng, region, PERIOD_STARTS[0] - timedelta(days=day), minutes=60
        )
    ]


def _generate_plans(rng: random.Random) -> list[tuple]:
    durations = [None, -(2**31), -1, 0, 1, 1, 2, 7, 30, 31, 365, 2**31 - 1]
    dates = [
        None,
        date(1990, 1, 1),
        date(9999, 12, 31),
        *(start.date() for start in PERIOD_STARTS),
    ]
    return [
        (
            plan_id,
            rng.choice([None, 1, 1, 1, *range(2, 40)]),
            rng.choice(REGIONS * 3 + EDGE_CASE_REGIONS + ["IDLE1"]),
            rng.choice(dates),
            rng.choice([*NOT_FINITE, 0.0, *[-2.5, 1.0, 10.25] * 4]),
            rng.choice(durations),
            rng.choice(durations),
            rng.choice([*NOT_FINITE, 80.0, 80.0, -5.0]),
        )
        for plan_id in range(400)
    ]
