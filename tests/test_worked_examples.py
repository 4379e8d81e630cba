"""Ready-made queries on a few rows whose results were worked out by hand: ties, nulls, edges and empty ranges."""

import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headroom.cli import find_query
from headroom.layouts import (
    ATTRIBUTES,
    LOOKUP_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
)
from headroom.sources.dataset import TABLES
from tests.support import (
    assert_same_rows,
    at,
    build_csv_body,
    parse_date,
    collect_sorted_rows,
)

EXAMPLES = []


def example(columns):
    """Register a function, named after its query, that returns input tables and the expected ``columns``."""
    return lambda case: EXAMPLES.append(pytest.param(case, columns, id=case.__name__))


def prices(*rows):
    """Stored prices, each given as time in 2024, price and optionally other values."""
    ordinary = {
        "region_name": "Luzon",
        "commodity_type": "Dispatchable",
        "resource_name": "A",
    }
    return [
        {
            "row_id": n,
            **ordinary,
            "time_interval": time and at(f"2024-{time}"),
            "marginal_price": price,
            **dict(*more),
        }
        for n, (time, price, *more) in enumerate(rows)
    ]


def build_resource_row(name):
    return {"resource_name": name}


def build_lookup_rows(*entries):
    """Lookup entries, each a name and the attributes in which it differs from a complete one."""
    complete = dict(zip(ATTRIBUTES, "PULFO"))
    return [
        {"entry_id": n, **build_resource_row(name), **complete, **dict(*more)}
        for n, (name, *more) in enumerate(entries)
    ]


def build_download_log_rows(*files):
    """Successful fetches of feed 1, each given as day of January and body. Later ones supersede earlier ones."""
    return [
        {
            "fetch_id": n,
            "feed_id": 1,
            "file_date": january_date(day),
            "fetched_at": at(f"2024-02-01 00:{n:02}"),
        }
        | {"http_status": 200, "body": body}
        for n, (day, body) in enumerate(files)
    ]


def build_request_rows(*arguments):
    return [
        {"request_id": n, "feed_id": 1, "run_date": january_date(30), **given}
        for n, given in enumerate(arguments)
    ]


def build_sheet_rows(*sheets):
    return [
        {"sheet_id": n, "row_no": k, "cells": row}
        for n, sheet in enumerate(sheets)
        for k, row in enumerate(sheet)
    ]


def build_workbook_rows(*rows):
    return [
        {"book_id": 1, "tab_index": 0, "tab_name": "T", "row_no": n, "cells": row}
        for n, row in enumerate(rows)
    ]


def january_date(day):
    return parse_date(f"2024-01-{day:02}")


INVALID_PRICE_POINTS = [
    (None, 7.0),
    ("01-01", None),
    ("01-01", math.nan),
    ("01-01", math.inf),
]
LOOKUP_WORKBOOK_ROWS = build_workbook_rows(list(LOOKUP_COLUMNS), ["a", *"PULFO"])
SHEET_HEADER = [*REQUIRED_PRICE_COLUMNS, "fuel"]


@example("request_id file_date scan_no is_fixed")
def day_range():
    asked = build_request_rows(
        {"max_days": 2},
        {"max_days": 0},
        {"max_days": -3},
        {"start_date": january_date(30), "max_days": 0},
        {"start_date": january_date(31)},
        {"end_date": january_date(1), "max_days": 2},
    )
    return {"fetch_requests": asked}, [
        (0, january_date(30), 1, False),
        (0, january_date(29), 2, False),
        (3, january_date(30), 1, True),
        (5, january_date(1), 1, False),
        (5, parse_date("2023-12-31"), 2, False),
    ]


@example("request_id fetch_id")
def stop_after_gap():
    log = build_download_log_rows(
        (30, build_csv_body("x")),
        (20, build_csv_body("x")),
        (9, build_csv_body("x")),
        (15, build_csv_body("x")),
        (15, "withdrawn"),
    )
    asked = build_request_rows(
        {},
        {"missing_limit": 9},
        {"missing_limit": 0},
        {"missing_limit": -1, "end_date": january_date(21)},
        {
            "missing_limit": 1,
            "start_date": january_date(1),
            "end_date": january_date(29),
        },
        {"missing_limit": 11, "max_days": 21},
        {"feed_id": 2},
    )
    expected = [(0, 0), (0, 1), (1, 0), (2, 0), (4, 1), (4, 2), (5, 0), (5, 1)]
    return {"daily_files": log, "fetch_requests": asked}, expected


@example("request_id file_date line_no resource_name marginal_price")
def load_date_range():
    log = build_download_log_rows(
        (
            30,
            build_csv_body(" A ,N/A", " A ,N/A", header="RESOURCE_NAME,marginal_price"),
        ),
        (2, build_csv_body("5,B", header="Marginal_Price,resource_name")),
    )
    asked = build_request_rows(
        {"start_date": january_date(1), "end_date": january_date(2)},
        {"feed_id": 9},
        *[{}] * 40,
    )
    shared = [
        (request, january_date(30), line, " A ", None)
        for request in range(2, 42)
        for line in (1, 2)
    ]
    return {"daily_files": log, "fetch_requests": asked}, [
        (0, january_date(2), 1, "B", "5"),
        *shared,
    ]


@example("file_date reason n_requests")
def pending_downloads():
    log = build_download_log_rows(
        (30, build_csv_body("x")),
        (29, build_csv_body("x")),
        (29, "try later"),
        (28, build_csv_body()),
    )
    expected = [
        (january_date(29), "short", 2),
        (january_date(28), "empty", 1),
        (january_date(27), "unfetched", 1),
    ]
    return {
        "daily_files": log,
        "fetch_requests": build_request_rows({"max_days": 4}, {"max_days": 2}),
    }, expected


@example("row_no column_name cell")
def grid_to_table():
    tab = build_workbook_rows(
        ["Title"],
        ["Location", "location", "row_no"],
        ["a", None],
        [" ", "", "", "beyond"],
        list("wxyz"),
    )
    names = ["Location", "location_1", "row_no_1"]
    cells = [
        (row_no, *pair)
        for row_no, row in {2: ["a", "", ""], 4: "wxy"}.items()
        for pair in zip(names, row)
    ]
    return {"lookup_sheets": tab}, cells


@example("sheet_id row_no label label_value")
def run_metadata():
    rows = [["t", "r", "c", name, "1"] for name in ("A", "B", "B", "b", "")]
    old = [
        (0, 0, " data_prep_rows "),
        (0, 3, "data_prep_rows"),
        (1, 0, "data_prep_rows"),
    ]
    tabs = [
        {"sheet_id": sheet, "row_no": row, "label": label, "label_value": "old"}
        for sheet, row, label in old
    ]
    tables = {
        "data_sheets": build_sheet_rows([SHEET_HEADER, *rows], [["unknown"]]),
        "lookup_sheets": LOOKUP_WORKBOOK_ROWS,
    }
    return tables | {"metadata_rows": tabs}, [
        (0, 0, " data_prep_rows ", "5"),
        (0, 3, "data_prep_rows", "old"),
        (0, 4, "data_prep_last_updated_utc", "2024-04-30 23:00:00"),
        (0, 5, "data_prep_last_updated_pht", "2024-05-01 07:00:00"),
        (0, 6, "data_prep_unmatched_resources", "3"),
        (0, 7, "reference_gsheet_id", "lookup_sheets"),
        (1, 0, "data_prep_rows", "old"),
    ]


@example("position resource_name is_listed n_rows")
def unmatched_resources():
    stored = prices(
        *[
            (None, None, build_resource_row(name))
            for name in ("A", "b", " b", "B", None, "é")
        ]
    )
    expected = [
        (1, "", False, 1),
        (2, "B", True, 1),
        (3, "b", True, 2),
        (4, "é", False, 1),
    ]
    return {
        "stored_prices": stored,
        "resource_list": build_lookup_rows(["a"], ["B", {"fuel": " "}], ["B"]),
    }, expected


@example("price_date n_rows mean_price min_price mean_7d previous_mean")
def daily_price_trend():
    stored = prices(
        ("01-01", -2.0),
        ("01-01 23:59", 8.0),
        ("01-07", 9.0),
        ("01-08", 0.0),
        *INVALID_PRICE_POINTS,
    )
    return {"stored_prices": stored}, [
        (january_date(1), 2, 3.0, -2.0, 3.0, None),
        (january_date(7), 1, 9.0, 9.0, 5.0, None),
        (january_date(8), 1, 0.0, 0.0, 4.5, 9.0),
    ]


@example("day_of_week hour_of_day n_rows n_dates mean_price median_price")
def weekly_price_profile():
    mondays = [("01-01", 1.0), ("01-01 00:59", 2.0), ("01-08", 4.0), ("01-08", 13.0)]
    expected = [(1, 0, 4, 2, 5.0, 3.0), (7, 2, 1, 1, 6.0, 6.0)]
    return {
        "stored_prices": prices(*mondays, ("03-10 02:30", 6.0), *INVALID_PRICE_POINTS)
    }, expected


@example("pct n_rows marginal_price")
def price_duration_curve():
    stored = prices(
        ("01-01", 9.0), ("01-01", -1.0), ("01-01", 9.0), *INVALID_PRICE_POINTS
    )
    return {"stored_prices": stored}, [
        (pct, 3, 9.0 if pct <= 66 else -1.0) for pct in range(1, 101)
    ]


@example("hour_start luzon_price visayas_price mindanao_price n_regions spread")
def regional_spread():
    others = [
        ("01-01 00:59", 10.0, {"region_name": region})
        for region in ("Mindanao", "visayas", None)
    ]
    return {
        "stored_prices": prices(
            ("01-01", 1.0), ("01-01", 3.0), ("01-01 01:00", 5.0), *others
        )
    }, [
        (at("2024-01-01"), 2.0, None, 10.0, 2, 8.0),
        (at("2024-01-01 01:00"), 5.0, None, None, 1, None),
    ]


@example("week_start n_battery n_other battery_share battery_price other_price")
def battery_comparison():
    first_week = [
        ("01-07 23:59", price, build_resource_row(name))
        for price, name in [(8.0, "x_bat"), (1.0, "COMBAT"), (2.0, None)]
    ]
    stored = prices(*first_week, ("01-01", 3.0, {"is_battery": True}), ("01-08", 4.0))
    return {"stored_prices": stored}, [
        (january_date(1), 1, 3, 0.25, 8.0, 2.0),
        (january_date(8), 0, 1, 0.0, None, 4.0),
    ]


@example("depth fuel operator_owner plant_name n_rows n_resources mean_price")
def fuel_owner_rollup():
    stored = prices(
        *[
            ("01-31", price, build_resource_row(name))
            for price, name in zip([1.0, 3.0, 8.0, 4.0], ["A", "a ", "B", ""])
        ]
    )
    return {
        "stored_prices": stored,
        "resource_list": build_lookup_rows(["A"], ["B", {"plant_name": "Q"}]),
    }, [
        (0, None, None, None, 4, 2, 4.0),
        (1, "F", None, None, 3, 2, 4.0),
        (1, "", None, None, 1, 0, 4.0),
        (2, "F", "O", None, 3, 2, 4.0),
        (2, "", "", None, 1, 0, 4.0),
        (3, "F", "O", "P", 2, 1, 2.0),
        (3, "F", "O", "Q", 1, 1, 8.0),
        (3, "", "", "", 1, 0, 4.0),
    ]


@example("n_rows n_owners concentration top_owner top_share")
def owner_concentration():
    owners = build_lookup_rows(
        *[
            [name, {"operator_owner": owner}]
            for name, owner in zip("ABCD", ["y", "Y", "x", "z"])
        ]
    )
    stored = prices(*[("01-01", 1.0, build_resource_row(name)) for name in "ABCCDE"])
    return {"stored_prices": stored, "resource_list": owners}, [(5, 3, 0.36, "X", 0.4)]


@example("price_rank resource_key peak_price peak_at fuel")
def top_priced_resources():
    peaks = [
        ("01-01 09:00", 5.0, build_resource_row("z")),
        ("01-01 08:00", 5.0, build_resource_row("Z ")),
        ("01-01", 99.0, build_resource_row(" ")),
    ]
    stored = prices(
        *peaks, *[("01-01", 1.0, build_resource_row(name)) for name in "ZKJIHGFEDCBA"]
    )
    tied = [
        (rank, key, 1.0, at("2024-01-01"), "")
        for rank, key in enumerate("ABCDEFGHI", 2)
    ]
    first = (1, "Z", 5.0, at("2024-01-01 08:00"), "F")
    return {"stored_prices": stored, "resource_list": build_lookup_rows(["Z"])}, [
        first,
        *tied,
    ]


@example(
    "resource_name open_price high_price low_price close_price mean_price n_intervals"
)
def hourly_price_bars():
    rows = [
        ("01-01 00:55", 3.0),
        ("01-01", 4.0, build_resource_row("A ")),
        ("01-01", 99.0),
        ("01-01 00:05", -1.0),
    ]
    stored = prices(
        *INVALID_PRICE_POINTS, *rows, ("01-01", 0.0, build_resource_row("a"))
    )
    return {"stored_prices": stored}, [
        ("A", 4.0, 4.0, -1.0, 3.0, 2.0, 3),
        ("a", 0.0, 0.0, 0.0, 0.0, 0.0, 1),
    ]


@example("price_date marginal_price age_days")
def daily_closing_prices():
    stored = prices(
        ("01-01", 1.0), ("01-01 23:59", 2.0), ("01-02", 3.0), ("01-11", 4.0)
    )
    carried = [(january_date(2 + age), 3.0, age) for age in range(8)]
    return {"stored_prices": stored}, [
        (january_date(1), 2.0, 0),
        *carried,
        (january_date(11), 4.0, 0),
    ]


@example("month_start n_steps n_flat mean_abs_change max_change min_change")
def price_volatility():
    times = [
        "01-31 23:55",
        "01-31 23:57",
        "02-01",
        "02-01 00:05",
        "02-01 00:10",
        "02-01 00:20",
    ]
    stored = prices(*zip(times, [1.0, 50.0, 5.0, 5.0, 3.0, 70.0]))
    return {"stored_prices": stored}, [(parse_date("2024-02-01"), 3, 1, 2.0, 4.0, -2.0)]


@example("resource_name n_days start_level end_level slope")
def price_trend_slopes():
    rising = [
        ("01-01", 9.0),
        ("01-01 12:00", 11.0),
        ("01-02", 12.0),
        ("01-03", 14.0),
        ("01-04", 16.0),
        ("01-11", 30.0),
    ]
    flat = [
        (f"01-0{day}", 0.1, build_resource_row(name))
        for name, days in {"flat": "12345", "few": "1234"}.items()
        for day in days
    ]
    return {"stored_prices": prices(*rising, *flat)}, [
        ("A", 5, 10.0, 30.0, 2.0),
        ("flat", 5, 0.1, 0.1, 0.0),
    ]


@example("view fuel resource_name n_rows mean_price n_spikes first_spike_at")
def dashboard_extract():
    stored = prices(
        ("01-01 03:00", 5000.0),
        ("01-01", 1000.0),
        ("01-01", 4999.0, build_resource_row("B")),
        *INVALID_PRICE_POINTS,
    )
    return {"stored_prices": stored, "resource_list": build_lookup_rows(["A"])}, [
        ("trend", "F", None, 2, 3000.0, 1, at("2024-01-01 03:00")),
        ("spike", "F", "A", 2, 3000.0, 1, at("2024-01-01 03:00")),
        ("trend", "", None, 1, 4999.0, 0, None),
    ]


@example("n_files first_date last_date missing_columns n_extra")
def header_drift():
    drifted = ",".join([*RAW_COLUMNS[1:], " time_interval", "region_name"])
    log = build_download_log_rows(
        *enumerate(
            [
                build_csv_body("x"),
                build_csv_body("x", header=drifted),
                "\ufeff" + build_csv_body("x"),
                build_csv_body(),
            ],
            1,
        )
    )
    return {"daily_files": log}, [
        (2, january_date(1), january_date(3), "", 0),
        (1, january_date(2), january_date(2), "time_interval", 2),
    ]


def lines(*rows):
    names = ["line_id", "feed_id", "time_interval", "region_name", "commodity_type"]
    return [
        dict(
            zip(names, row), file_date=january_date(row[0]), fetched_at=at("2024-02-01")
        )
        for row in rows
    ]


@example("field_name raw_value n_lines n_feeds last_date")
def unmapped_codes():
    raw = lines(
        (1, 1, "", "cluz", "Dr"),
        (1, 1, "", "cluz", "Dr"),
        (2, 2, "", "cluz", ""),
        (3, 1, "", None, "Ru"),
    )
    return {"price_lines": raw}, [
        ("region_name", "cluz", 2, 2, january_date(2)),
        ("commodity_type", "", 1, 1, january_date(2)),
    ]


@example("position line_id")
def sort_for_ingest():
    rows = [
        ("EOF", "CLUZ"),
        ("1/1/2024", None),
        ("1/1/2024", "CVIS"),
        ("1/1/2024", "CMIN"),
        ("2024-01-01", "CMIN"),
    ]
    raw = lines(
        *[(n, 1, time, region, "Dr") for n, (time, region) in enumerate(rows, 1)]
    )
    return {"price_lines": raw}, list(enumerate([4, 5, 3, 2, 1], 1))


@example("entry_id attribute_name kept_value ignored_value fills_blank")
def lookup_conflicts():
    first = {"fuel": None}
    second = {"plant_name": "p", "location": " "}
    entries = build_lookup_rows(
        ["A", first], [" a", second], ["A", first], [" ", first], [""]
    )
    return {"resource_list": entries}, [
        (1, "plant_name", "P", "p", False),
        (1, "fuel", "", "F", True),
    ]


@example("n_rows n_complete n_partial n_unlisted complete_share n_unlisted_keys")
def lookup_coverage():
    stored = prices(
        (None, 1.0),
        *[
            ("01-01", None, build_resource_row(name))
            for name in ("a", "B", "C", "c ", None)
        ],
    )
    return {
        "stored_prices": stored,
        "resource_list": build_lookup_rows(["A"], ["B", {"fuel": ""}], [""]),
    }, [(5, 1, 1, 3, 0.2, 1)]


@example("resource_key n_entries n_rows n_spellings usual_spelling first_seen")
def resource_roster():
    stored = prices(
        ("01-02", None, build_resource_row("a")),
        *[(None, 1.0, build_resource_row(name)) for name in ("A ", "C", "")],
    )
    expected = [
        ("A", 0, 2, 2, "A ", at("2024-01-02")),
        ("B", 2, 0, 0, None, None),
        ("C", 1, 1, 1, "C", None),
    ]
    return {
        "stored_prices": stored,
        "resource_list": build_lookup_rows(["B"], ["b"], ["C"], [None]),
    }, expected


@example("resource_key attribute_name old_value new_value change_kind n_rows n_sheets")
def relabel_changes():
    rows = [
        ["t", "r", "c", name, "1", fuel]
        for name, fuel in [("A", " F "), ("a", "f"), ("B", "Coal"), ("C", "")]
    ]
    added = [
        ("A", name, "", value, "added", 3, 2)
        for name, value in zip(ATTRIBUTES, "PULFO")
        if name != "fuel"
    ]
    expected = [
        *added,
        ("A", "fuel", "f", "F", "changed", 1, 1),
        ("B", "fuel", "Coal", "", "erased", 1, 1),
    ]
    return {
        "data_sheets": build_sheet_rows([SHEET_HEADER, *rows], [SHEET_HEADER, rows[0]]),
        "lookup_sheets": LOOKUP_WORKBOOK_ROWS,
    }, expected


@example("sheet_id n_rows n_unreadable n_absent n_equal n_different")
def reconcile_sheets():
    quotes = [("A", "2"), ("A", "2.0"), ("A", "3"), ("a", "1"), ("A", "N/A"), ("", "1")]
    sheet = [
        SHEET_HEADER,
        *[["1/1/2024", "r", " Dispatchable", *quote] for quote in quotes],
    ]
    tables = {
        "data_sheets": build_sheet_rows(sheet, [SHEET_HEADER]),
        "stored_prices": prices(("01-01", 1.0), ("01-01", 2.0)),
    }
    return tables, [(0, 6, 2, 1, 2, 1)]


@example("ingested_at_market n_rows mean_lag_hours max_lag_hours previous_mark n_late")
def ingest_freshness():
    first, second = ({"ingested_at_utc": at(f"2024-01-0{day}")} for day in (1, 2))
    rows = [
        ("01-01 09:00", None, first),
        ("01-01 09:00", 1.0, second),
        ("01-01 08:30", 1.0, second),
        ("01-09", 1.0),
    ]
    return {"stored_prices": prices(*rows, (None, 1.0, second))}, [
        (at("2024-01-01 08:00"), 1, -1.0, -1.0, None, 0),
        (at("2024-01-02 08:00"), 2, 23.25, 23.5, at("2024-01-01 09:00"), 1),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dataset, tmp_path_factory):
    """The selected cases, running side by side, since one tiny query leaves most cores idle."""
    schemas = {name: pq.read_schema(f"{odd_dataset}/{name}.parquet") for name in TABLES}

    def run(folder, case, columns):
        tables, expected = case()
        for name, schema in schemas.items():
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return (
            collect_sorted_rows(
                find_query(case.__name__)(spark, str(folder)), *columns.split()
            ),
            expected,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        given["case"]: pool.submit(run, tmp_path_factory.mktemp("example"), **given)
        for given in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "columns"), EXAMPLES)
def test_worked_example(outcomes, case, columns):
    assert_same_rows(*outcomes[case].result())
