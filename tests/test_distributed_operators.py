"""Tests for the operators that partition large groups, checked against brute-force results on skewed input."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    expr,
    floor,
    lit,
    parse_json,
    sequence,
    spark_partition_id,
    when,
)

from headroom.operators.dedup import first_per_key, get_latest_candidates
from headroom.operators.graph import connected_components
from headroom.operators.joins import BROADCAST_SETTING, Lookup, lookup_join, salted_join
from headroom.operators.ordering import (
    add_preceding_max,
    add_position,
    sort_for_publish,
)
from headroom.operators.quantiles import exact_median, values_at_ranks
from headroom.operators.similarity import find_fuzzy_matches
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows


def create_skewed_facts_df(spark, n_rows=3000):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 > 0, col("id") % 997)
    return spark.range(n_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, join_strategy, how):
    facts_df = create_skewed_facts_df(spark)
    lookup_df = create_df(
        spark, "key int, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(
        create_skewed_facts_df(spark, 30_000), spark.range(997).toDF("key"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 1.5 * statistics.mean(partition_sizes)


def test_salted_join_preserves_unhashable_columns(spark):
    unhashable = {
        "tags": create_map("id", "key"),
        "parsed": array(parse_json(col("id").cast("string"))),
    }
    joined_df = salted_join(
        create_skewed_facts_df(spark).withColumns(unhashable),
        spark.range(997).toDF("key"),
        ["key"],
    )
    assert (
        joined_df.filter("tags[id] <=> key and cast(parsed[0] as long) = id").count()
        == 3000
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(BROADCAST_SETTING, "1000")
    assert Lookup(
        create_df(spark, "key int, cells array<string>", [(1, ["x"])]), ["key"]
    ).is_small
    assert not Lookup(
        create_df(spark, "key int, cells array<string>", [(1, ["x" * 1000])]), ["key"]
    ).is_small
    assert not Lookup(
        spark.range(1).withColumn("blob", lit(bytes(1000))), ["id"]
    ).is_small


@pytest.mark.parametrize("by", [[], ["sheet"]])
def test_positions_are_consecutive_across_partitions_and_files(
    spark, configure, join_strategy, by
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxRecordsPerFile", "37")
    rng = random.Random(1)
    rows = [
        (rng.choice([2, 2, 2, 1, 3, 4]), value)
        for value in rng.sample(range(10_000), 500)
    ]
    expected = [
        (
            sheet,
            value,
            sum(other <= value and (not by or group == sheet) for group, other in rows),
        )
        for sheet, value in rows
    ]
    assert collect_sorted_rows(
        add_position(create_df(spark, "sheet int, value int", rows), ["value"], by)
    ) == sorted(expected)


def test_unparseable_timestamps_sort_last_and_keep_original_text(spark):
    df = create_df(
        spark, "time_interval string", [("bad",), ("1/2/2024",), ("2024-01-01",)]
    )
    assert [time for (time,) in sort_for_publish(df).collect()] == [
        "2024-01-01",
        "1/2/2024",
        "bad",
    ]


def test_running_max_carries_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(2), step, rng.choice([None, rng.randrange(step + 1)]))
        for step in range(200)
    ]
    expected = [
        (
            *row,
            max(
                (v for g, s, v in rows if g == row[0] and s < row[1] and v is not None),
                default=None,
            ),
        )
        for row in rows
    ]
    df = create_df(spark, "feed int, step int, value int", rows)
    assert_same_rows(
        collect_sorted_rows(
            add_preceding_max(
                df, col("value"), "m", ["step"], floor(col("step") / 7), ["feed"]
            )
        ),
        expected,
    )


def test_order_statistics_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "ties": [0.0, -0.0, 0.0, 7.0] * 40,
        "one band": [1000 + rng.random() / 1000 for _ in range(101)],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    all_ranks_df = values_at_ranks(df, ["name"], "x", lambda n: sequence(lit(1), n))
    expected = [
        (name, len(values), *ranked)
        for name, values in groups.items()
        for ranked in enumerate(sorted(values))
    ]
    assert collect_sorted_rows(all_ranks_df) == sorted(expected)
    assert dict(collect_sorted_rows(exact_median(df, ["name"], "x", "m"))) == {
        n: statistics.median(v) for n, v in groups.items()
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1999, n) for n in range(1000, 1500)]
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (4000, 4000)]
    members = {}
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", chain + star + cycle))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(401)),
        [*range(1000, 1500), 1999],
        [3000, 3001, 3002],
    ]
    assert all(component in nodes for component, nodes in members.items())


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current = [i]
        for j, b in enumerate(right, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


def test_fuzzy_matches_equal_brute_force_comparison(spark):
    rng = random.Random(4)
    alphabet = "ABÑ\N{BATTERY}"

    def add_typos(word):
        for _ in range(rng.randrange(3)):
            index = rng.choice([0, len(word), rng.randint(0, len(word))])
            word = (
                word[:index]
                + rng.choice(["", *alphabet])
                + word[index + rng.randrange(2) :]
            )
        return word

    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 3, 14, 38, 40, 41, 43, 90)
    ]
    names, candidates = (
        {add_typos(word) for word in words for _ in range(12)} for _ in range(2)
    )
    candidate_pairs = [
        pair
        for pair in itertools.product(names, candidates)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    ]
    expected = [
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    matches_df = find_fuzzy_matches(
        *(
            create_df(spark, "name string", list(zip(side)))
            for side in (names, candidates)
        )
    )
    assert len(expected) > 200
    assert collect_sorted_rows(matches_df) == sorted(expected)


@pytest.mark.parametrize(
    "fetch_type, id_type", [("timestamp_ntz", "long"), ("timestamp", "string")]
)
def test_candidates_include_latest_row_per_key(spark, fetch_type, id_type):
    boundaries = [-(2**42) - 1, -(2**42), -2, -1, 0, 1, 2**42 - 2, 2**42 - 1, 2**42]
    dst_transitions = ["2024-03-10 02:30", "2024-03-10 03:10", "2024-11-03 01:30"]
    times = [
        None,
        *map(at, dst_transitions),
        *(at("1970-01-01") + timedelta(microseconds=n) for n in boundaries),
    ]
    values = [
        [*times, datetime.min, datetime.max],
        times,
        [None, *boundaries, -(2**63), 2**63 - 1],
    ]
    rng, records = random.Random(0), []
    for key in [None, *range(1000)]:
        sort_keys = list(
            itertools.product(*(rng.sample(choices, 2) for choices in values))
        )
        records += [
            (key, *sort_key, rng.choice([None, *"aaa"]), rng.random())
            for sort_key in rng.sample(sort_keys, 5)
        ]
    schema = "key int, time timestamp_ntz, fetched timestamp_ntz, id long, region string, price double"
    casts = {"fetched": col("fetched").cast(fetch_type), "id": col("id").cast(id_type)}
    df = create_df(spark, schema, records * 2).withColumns(casts)
    order_columns = ["time", "fetched", "id"]
    candidates_df = get_latest_candidates(df, ["key"], order_columns)
    order = [desc(name) for name in order_columns]
    assert candidates_df.dtypes == df.dtypes and candidates_df.exceptAll(df).isEmpty()
    assert collect_sorted_rows(
        first_per_key(candidates_df, ["key"], order)
    ) == collect_sorted_rows(first_per_key(df, ["key"], order))


def test_hot_key_reduces_to_single_candidate(spark):
    time = expr("timestamp_ntz'2024-04-02' + id % 1000 * interval 1 second")
    df = spark.range(100_000).withColumns(
        {"key": lit("A"), "time": time, "price": -col("id")}
    )
    assert collect_sorted_rows(
        get_latest_candidates(df, ["key"], ["time", "id"]), "id", "price"
    ) == [(99_999, -99_999)]
