"""A small synthetic dataset of edge cases. All names, files and malformed strings are made up for the tests."""

import base64
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from headroom.layouts import (
    CLEAN_COLUMNS,
    LEGACY_PUBLISHED_COLUMNS,
    PUBLISHED_COLUMNS,
    RAW_COLUMNS,
)

NAMES = [
    "01ALFA_G01",
    "01ALFA_G01",
    " 01ALFA_G01\t",
    "01alfa _g01",
    "02BRAVO_BAT",
    "02BRAVO_BAT\u00a0",
    "03NIÑO_bat2",
    "COMBAT",
    '04"Q", X',
    "05LINE\nBREAK",
    "06ÉTÉ_G02",
    "\u3000",
    "",
    None,
]
TIMES = [
    "2024-04-29 00:05:00",
    "2024-04-29T00:05:00.750",
    "4/29/2024 12:05:00 AM",
    "4/29/2024 0:05",
    "4/29/2024",
    "4/29/2024 12:05:00 PM",
    "04/29/2024 1:05:00 PM\u00a0",
    "2024-03-10 02:30:00",
    "3/10/2024 2:30:00 AM",
    "2024-04-01",
    "2024-05-01 00:00:00",
    "2024-02-30 00:00:00",
    "4/29/2024 13:05:00 PM",
    "EOF",
    "",
    None,
]
PRICES = [
    "1000.5",
    "1000.50",
    " 7 ",
    "0",
    "-0.0",
    "-3",
    "1.25e3",
    "6000",
    "-Infinity",
    "NaN",
    "12d",
    "1,250",
    None,
]
REGIONS = ["CLUZ", "CLUZ", "CVIS", "CMIN", "cvis", "Luzon", "", None]
COMMODITIES = [
    "Dr",
    "Dr",
    "Ru",
    "Fr",
    "DR",
    "Fr ",
    "REGULATING UP",
    "réserve_2nd",
    " ",
    None,
]
RESOURCE_TYPES = ["GEN", "pump_load", " gen2set", "NON-SCHED", "N/A", None]
RAW_VALUES = dict(
    zip(RAW_COLUMNS, [TIMES, REGIONS, COMMODITIES, RESOURCE_TYPES, NAMES, PRICES])
)
LABELS = [
    "Coal",
    "COAL",
    " Hydro\t",
    "Acme, Inc.",
    "Plant  A",
    "plant a",
    "\u00a0",
    None,
]

TEXT = pa.string()
CELLS = pa.list_(pa.string())
TIME = pa.timestamp("us")
LONG = pa.int64()
INT = pa.int32()
DATE = pa.date32()


def write_odd_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all nine tables to a directory as Parquet files and return its path."""
    builders = (
        price_lines,
        daily_files,
        fetch_requests,
        listing_pages,
        stored_prices,
        data_sheets,
        metadata_rows,
        lookup_sheets,
        resource_list,
    )
    for build in builders:
        rng = random.Random(seed)
        types, rows = build(rng)
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, output_dir / f"{build.__name__}.parquet")
    return str(output_dir)


def price_lines(rng):
    rows = []
    for line_id in range(900):
        file_date = date(2024, 4, 30) - timedelta(rng.choice([0, 1, 2, 21, 22, 30, 52]))
        fetched_at = datetime(
            file_date.year, file_date.month, file_date.day, rng.choice([0, 23])
        )
        rows.append(
            (
                line_id,
                rng.randrange(3),
                file_date,
                fetched_at,
                *map(rng.choice, RAW_VALUES.values()),
            )
        )
    types = {"line_id": LONG, "feed_id": LONG, "file_date": DATE, "fetched_at": TIME}
    return types | dict.fromkeys(RAW_COLUMNS, TEXT), rows + rows[:40]


def _random_csv_body(rng):
    def format_field(value):
        value = value or ""
        should_quote = any(char in value for char in ",\n") or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    columns = rng.sample(RAW_COLUMNS, rng.choice([6, 6, 6, 5]))
    columns += rng.sample(
        ["marginal_price", " region_name", "Price (per.MW)", "", "feed_id"],
        rng.randrange(3),
    )
    records = [
        [rng.choice(RAW_VALUES.get(name, ['6" pipe', "a\r\nb"])) for name in columns]
        for _ in range(9)
    ]
    lines = [
        ",".join(map(format_field, record))
        for record in [map(rng.choice([str.upper, str]), columns), *records]
    ]
    lines.insert(rng.randrange(5), rng.choice(["", " \t"]))
    lines.append(
        rng.choice(["", "", "", "", "EOF", ",,", '""', '"a"b"c', '"cut off', "x," * 12])
    )
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)


def daily_files(rng):
    days_back = {
        0: [0, 1, 11, 12, 23, 29, 30],
        1: [9, 10, 20, 29, 30, 31],
        2: [10, 11],
        3: [0, 1, 2, 3, 4],
        4: [-1],
    }
    bad_responses = [
        (None, None),
        (404, "x" * 400),
        (200, "x" * 300),
        (200, "h" * 301),
        (200, "\n" * 301),
        (200, None),
    ]
    rows = []
    for feed_id, day_offsets in days_back.items():
        for day_offset in day_offsets:
            for _ in range(rng.choice([1, 1, 2, 3])):
                midnight = datetime(2024, 4, 30) - timedelta(day_offset)
                fetched_at = midnight + timedelta(
                    hours=rng.choice([-2, 20, 23, 23.5, 70])
                )
                response = (
                    rng.choice(bad_responses)
                    if rng.random() < 0.15
                    else (200, _random_csv_body(rng))
                )
                rows.append(
                    (len(rows), feed_id, midnight.date(), fetched_at, *response)
                )
    rows.append((len(rows), *rows[0][1:]))
    types = {"fetch_id": LONG, "feed_id": LONG, "file_date": DATE, "fetched_at": TIME}
    return types | {"http_status": INT, "body": TEXT}, rows + rows[:5]


def fetch_requests(rng):
    dates = [None, None, date(2024, 3, 30), date(2024, 4, 20), date(2024, 5, 2)]
    limits = [None, -1, 0, 1, 2, 10, 11, 90]
    rows = [
        (
            n,
            rng.randrange(6),
            date(2024, 4, 30),
            *rng.choices(dates, k=2),
            *rng.choices(limits, k=2),
        )
        for n in range(80)
    ]
    types = {
        "request_id": LONG,
        "feed_id": LONG,
        "run_date": DATE,
        "start_date": DATE,
        "end_date": DATE,
    }
    return types | {"max_days": INT, "missing_limit": INT}, rows


def listing_pages(rng):
    paths = ["/d/f.csv", "no-slash", "/año/" + "long/" * 30 + "f.csv", "/a\n/b\n", "/"]
    tokens = [base64.b64encode(path.encode()).decode() for path in paths] + [
        "a",
        "/w==",
        "L2Q",
        "L2Q=L2Q=",
        "====",
    ]
    pages = [
        f'<a href="?md_file=">x</a><a href="?md_file={token}">md_file=L3gv</a>'
        for token in tokens
    ]
    rows = [
        (
            n,
            n % 5,
            datetime(2024, 4, rng.choice([1, 2])),
            f"https://feed.example/{n}",
            html,
        )
        for n, html in enumerate([*pages, "MD_FILE=L2Qv", "", None])
    ]
    return {
        "page_id": LONG,
        "feed_id": LONG,
        "crawled_at": TIME,
        "url": TEXT,
        "html": TEXT,
    }, rows


def stored_prices(rng):
    regions = ["Luzon", "Luzon", "Visayas", "Mindanao", "cvis", "", None]
    commodities = [
        "Dispatchable",
        "Dispatchable",
        "Dispatchable ",
        "Regulating Up",
        "",
        None,
    ]
    edge_prices = [
        0.0,
        -0.0,
        -120.0,
        5000.0,
        30000.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    starts = [
        datetime(2024, 3, 10, 1, 50),
        datetime(2024, 3, 31, 23, 40),
        datetime(2024, 4, 29, 0, 0, 0, 250000),
    ]
    starts += [datetime(2024, 4, day, 23, 30) for day in (1, 2, 12, 20, 27, 28)]
    rows = []
    for _ in range(130):
        name, commodity, region, time = map(
            rng.choice, (NAMES, commodities, regions, starts)
        )
        base_price = rng.choice([900, 900, 900, 7000])
        for _ in range(12):
            time += timedelta(
                minutes=rng.choice([5, 5, 5, 5, 5, 5, 0, 2, 10, 15, 60, 61])
            )
            price = (
                rng.choice(edge_prices)
                if rng.random() < 0.15
                else round(base_price * rng.uniform(1, 2), 2)
            )
            ingested_at = rng.choice([*starts[:5], datetime(2024, 4, 30, 23), None])
            values = (
                region,
                commodity,
                "Gen",
                name,
                price,
                rng.choice([True, None]),
                "RSVMKT",
                None,
                ingested_at,
            )
            rows.append(
                (len(rows) * 3 - 10, time if rng.random() < 0.97 else None, *values)
            )
    types = (
        {"row_id": LONG}
        | dict.fromkeys(CLEAN_COLUMNS, TEXT)
        | {"time_interval": TIME, "ingested_at_utc": TIME}
    )
    return types | {"marginal_price": pa.float64(), "is_battery": pa.bool_()}, rows


def data_sheets(rng):
    values = RAW_VALUES | {
        "commodity_type": ["Dispatchable", " Dispatchable", ""],
        "source": [" rsvmkt "],
    }
    values |= {
        "source_url": ["HTTPS://market.example/"],
        "marginal_price": [*PRICES, "5000", "3e4", "inf"],
    }
    layouts = [
        CLEAN_COLUMNS,
        PUBLISHED_COLUMNS,
        LEGACY_PUBLISHED_COLUMNS,
        PUBLISHED_COLUMNS[:12],
        RAW_COLUMNS[:4],
    ]
    layouts.append(
        (*reversed(CLEAN_COLUMNS), "notes", "marginal_price", "notes", "###")
    )
    rows = [(90, 0, []), (90, 1, ["x"]), (91, 4, list(CLEAN_COLUMNS))]
    for sheet_id, columns in enumerate(layouts * 2):
        header = [f" {name.title().replace('_', '/')}" for name in columns]
        body = [
            [rng.choice(values.get(name, LABELS)) for name in columns]
            for _ in range(25)
        ]
        body += [
            [],
            [None, "\u00a0"],
            body[0],
            body[1][:3],
            body[2] + ["more"],
            [""] * 20 + ["far"],
            header,
        ]
        body += [["\ufeffmark", "a\rb", "c\r\n", '"', "007", " "]]
        grid = body if sheet_id < len(layouts) else [header, *body]
        rows += [
            (sheet_id, sheet_id + 2 * index, cells) for index, cells in enumerate(grid)
        ]
    return {"sheet_id": LONG, "row_no": LONG, "cells": CELLS}, rows


def metadata_rows(rng):
    labels = [
        "last_updated_utc",
        " last_updated_utc\u00a0",
        "LAST_UPDATED_PHT",
        "last_updated_pht",
        "",
        None,
    ]
    labels += [
        "data_prep_last_updated_utc",
        "data_prep_last_updated_utc",
        "data_prep_rows",
    ]
    times = [
        "2024-04-29 23:00:00",
        "2024-04-29 22:59:59",
        "2024-04-30 05:00:00",
        "2024-04-30",
        "2024-02-30 00:00:00",
    ]
    rows = [
        (sheet_id, 3 * index, rng.choice(labels), rng.choice([*times, None]))
        for sheet_id in range(4, 40)
        for index in range(rng.randrange(1, 7))
    ]
    return {"sheet_id": LONG, "row_no": LONG, "label": TEXT, "label_value": TEXT}, rows


def lookup_sheets(rng):
    column_names = [
        "Full resource name",
        "PLANT",
        "Unit / Gen.",
        "Province:",
        "energy-type",
        "Operator & Owner",
    ]
    rows = [
        (50, 0, "Only a header", 0, column_names),
        (51, 0, "Starts late", 10, column_names),
    ]
    for book_id in range(14):
        for tab_index in range(rng.choice([1, 2])):
            header = rng.sample(column_names, rng.choice([6, 6, 5, 3])) + [
                "Owner",
                "a",
                "A",
                "a 1",
                None,
                "#",
            ]
            body = [
                [rng.choice(NAMES if "name" in str(h) else LABELS) for h in header]
                for _ in range(2)
            ]
            title_rows = [["Register"], []] * rng.choice([0, 0, 1, 5])
            grid = [*title_rows, header, *body, [" ", None], body[0][:2], header]
            rows += [
                (book_id, tab_index, f"Tab {tab_index}", row_no, cells)
                for row_no, cells in enumerate(grid)
            ]
    return {
        "book_id": LONG,
        "tab_index": INT,
        "tab_name": TEXT,
        "row_no": LONG,
        "cells": CELLS,
    }, rows


def resource_list(rng):
    names = [
        *NAMES[:7],
        "KOMBAT",
        "COMBAT12",
        "OMBA",
        "06ETE_G02",
        "06ETE_G03",
        " ",
        None,
    ]
    rows = [(n, rng.choice(names), *rng.choices(LABELS, k=5)) for n in range(1, 50)]
    rows.append(
        (0, "02bravo_bat", "Bravo Park", "Bank 1", "Coast", "Battery", "Acme, Inc.")
    )
    columns = (
        "resource_name",
        "plant_name",
        "unit_generator",
        "location",
        "fuel",
        "operator_owner",
    )
    return {"entry_id": LONG} | dict.fromkeys(columns, TEXT), rows
