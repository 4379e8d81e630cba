"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from headroom.cli import find_query
from headroom.operators.enrichment import find_unmatched_names_by_lookup
from headroom.operators.queries import load_label_lookup
from headroom.plans.publish import build_published_table
from headroom.sources.dataset import load
from tests.support import dataset, get_query_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name, mode="simple": get_query_plan(
        find_query(name)(spark, dataset("sf0.001")), mode
    )


@pytest.mark.parametrize(
    "name, n_scans, n_shuffles",
    [
        ("standardize_prices", 1, 0),
        ("enrich_prices", 1, 0),
        ("read_daily_csv", 1, 1),
        ("clean_prices", 1, 1),
        ("new_rows_only", 2, 2),
        ("run_counts", 2, 2),
        ("price_spikes", 1, 2),
        ("interval_gaps", 1, 2),
        ("spike_episodes", 1, 3),
        ("smoothed_prices", 1, 4),
        ("approx_price_quantiles", 1, 1),
    ],
)
def test_queries_scan_tables_once_without_python_udfs(plan, name, n_scans, n_shuffles):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan"),
        len(re.findall(r"- Exchange ", plan_text)),
    ) == (n_scans, n_shuffles)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "name",
    ["clean_prices", "mark_available", "dedup_dimension", "top_priced_resources"],
)
def test_hot_key_rows_are_pruned_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_reports_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("daily_price_trend")
    assert "LessThan(marginal_price,Infinity)" in plan_text
    assert "resource_name" not in re.search("ReadSchema: .*", plan_text).group()


def test_publish_joins_after_single_shuffle_and_unmatched_report_reads_only_names(
    spark, plan
):
    prices_df = load(spark, dataset("sf0.001"), "stored_prices")
    label_lookup = load_label_lookup(spark, dataset("sf0.001"))
    plan_nodes = re.findall(
        "Sort |BroadcastHashJoin|- Exchange",
        get_query_plan(build_published_table(prices_df, label_lookup)),
    )
    assert plan_nodes == ["Sort ", "BroadcastHashJoin", "- Exchange"]
    assert "ReadSchema: struct<resource_name:string>" in get_query_plan(
        find_unmatched_names_by_lookup(prices_df, label_lookup)
    )


def test_string_columns_are_parsed_once(plan):
    assert (
        plan("read_daily_csv").count("regexp_extract_all(CASE WHEN StartsWith(body")
        == 1
    )
    assert not re.search("Filter .*RLIKE", plan("new_rows_only"))


@pytest.mark.parametrize(
    "name", ["new_rows_only", "enrich_prices", "read_daily_csv", "hourly_price_bars"]
)
def test_codegen_method_sizes_are_below_jit_limit(plan, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < JIT_LIMIT
    )
