"""Verify that the skew-resistant operators match their naive implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.frames import rows, values
from tidyvault.operators import joins, ordered, row_changes
from tidyvault.operators.components import cluster_rows
from tidyvault.operators.edit_distance import one_edit_pairs, join_within_edit_distance
from tidyvault.operators.quantiles import exact_summary
from tidyvault.operators.sampling import stratified_sample
from tidyvault.operators.slicing import SLICE, plan_slices

SKEWED_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Build skewed data: a third of the rows share one key and timestamp; a third have null keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    micros = F.when(row_id % 3 == 0, 7).when(
        row_id % 50 != 1, F.pmod(F.hash(row_id), F.lit(900))
    )
    time = (
        F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00'")
        + F.expr("INTERVAL 1 MICROSECOND") * micros
    )
    value = F.when(row_id % 1_000 < 3, F.pmod(F.hash(row_id), F.lit(1_000)))
    return spark.range(SKEWED_ROWS).select(
        row_id, key.alias("key"), time.alias("time"), value.alias("value")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_window_functions(skewed, keys):
    value = F.col("value")
    factories = (
        ordered.total,
        ordered.min_measure,
        ordered.max_measure,
        ordered.nearest_non_null,
    )
    measures = [factory(value) for factory in factories]
    actual_df = ordered.add_running_measures(
        skewed,
        keys,
        ["time", "id"],
        before={f"before_{i}": measure for i, measure in enumerate(measures)},
        after={f"after_{i}": measure for i, measure in enumerate(measures)},
    )
    expected_columns = []
    for direction in (F.asc, F.desc):
        window = Window.partitionBy(*keys).orderBy(direction("time"), direction("id"))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        expected_columns += [
            F.zeroifnull(F.sum(value).over(preceding_window)),
            F.min(value).over(preceding_window),
            F.max(value).over(preceding_window),
            F.last(value, ignorenulls=True).over(preceding_window),
        ]
    assert sorted(rows(actual_df)) == sorted(
        rows(skewed.select("*", *expected_columns))
    )


def test_running_measures_support_invalid_utf8_keys(spark):
    # The key is corrupted on purpose: its bytes are not UTF-8.
    key = F.when(F.col("id") % 2 == 0, F.unhex(F.lit("FF")).cast("string")).otherwise(
        "\ufffd"
    )
    df = spark.range(2_000).withColumn("key", key)
    actual_df = ordered.add_running_measures(
        df, ["key"], ["id"], before={"earlier": ordered.row_count()}
    )
    assert actual_df.filter("earlier = id div 2").count() == 2_000


def test_slices_split_hot_key_evenly(skewed):
    sliced_df = plan_slices(skewed, ["key"], ["time", "id"], count=30).assign(skewed)
    sizes = values(sliced_df.groupBy(SLICE).count(), "count")
    assert len(sizes) == 30 and max(sizes) < 2 * SKEWED_ROWS / 30


def test_surrogate_keys_do_not_depend_on_partitioning(skewed):
    for df in (skewed.coalesce(1), skewed.repartition(13, "value")):
        keyed_df = ordered.add_surrogate_keys(df, "number", ["id"], start=2**40)
        assert (
            keyed_df.filter(F.col("number") == F.col("id") + 2**40).count()
            == SKEWED_ROWS
        )


@pytest.mark.parametrize("forward, inclusive", list(product([False, True], repeat=2)))
def test_as_of_join_matches_brute_force(spark, forward, inclusive):
    choice = random.Random(0).choice
    left_rows, history_rows = (
        [
            (i, choice(["a", "a", "b", None]), choice([*range(12), None]))
            for i in range(90)
        ]
        for _ in "pf"
    )

    def compute_expected(key, time):
        matches = sorted(
            (t, row_id)
            for row_id, k, t in history_rows
            if None not in (key, time, t) and k == key
            if (inclusive if t == time else (t > time) == forward)
        )
        return len(matches), matches[0 if forward else -1][1] if matches else None

    joined_df = ordered.as_of_join(
        *[
            spark.createDataFrame(side, "id int, key string, time int")
            for side in (left_rows, history_rows)
        ],
        ["key"],
        row_order=("time", "id"),
        history_order=("time", "id"),
        measures={
            "seen": ordered.row_count(),
            "closest": ordered.nearest_non_null(F.col("id")),
        },
        forward=forward,
        inclusive=inclusive,
    )
    assert_same_rows(
        rows(joined_df), [(*row, *compute_expected(*row[1:])) for row in left_rows]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("4", 3), (None, 4)], "key string, n int"
    )
    assert len(joins.find_hot_keys(skewed, ["key"])) == 2
    salted_df = joins.salted_join(skewed, right_df, ["key"], ["id"], how)
    assert Counter(rows(salted_df)) == Counter(rows(skewed.join(right_df, "key", how)))


def test_all_hot_keys_get_salt_buckets_regardless_of_key_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(12_000_000, numPartitions=2).select(
        (F.col("id") % 1200).alias("key")
    )
    salt_buckets = joins.find_hot_keys(df, ["key"])
    assert len(salt_buckets) == 1200 and max(salt_buckets.values()) < 10


def test_lookup_join_above_broadcast_limit_returns_same_rows(skewed, monkeypatch):
    lookup_df = skewed.groupBy("key").count()
    broadcast_rows = rows(joins.lookup_join(skewed, lookup_df, ["key"], ["id"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    assert Counter(
        rows(joins.lookup_join(skewed, lookup_df, ["key"], ["id"]))
    ) == Counter(broadcast_rows)


def test_clustering_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(10**6), 10**6), 9_000)
    chain = nodes[:600]
    spokes = nodes[600:8_000]
    other_nodes = nodes[8_000:]
    edges = [*zip(chain, chain[1:]), *[(spokes[0], spoke) for spoke in spokes]]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(450)]

    clustered_df = cluster_rows(
        spark.createDataFrame([(node,) for node in nodes], "id long"),
        "id",
        spark.createDataFrame(edges + edges[:5], "a long, b long"),
    )
    assert sorted(rows(clustered_df)) == sorted(
        brute_force.find_connected_components(nodes, edges)
    )


def test_edit_distance_joins_find_all_pairs(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("ab🙂", repeat=size)
    ]
    input_rows = [(i, 1, text) for i, text in enumerate(texts)] + [(-1, 2, "a")]
    df = spark.createDataFrame(input_rows, "id int, block int, text string")
    single_edits = {
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    }
    transpositions = {
        (a, b)
        for a, b in combinations(texts, 2)
        if any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))
    }
    for swaps, expected in (
        (False, single_edits),
        (True, single_edits | transpositions),
    ):
        pairs_df = one_edit_pairs(df, "id", ["block"], "text", swaps=swaps)
        assert_same_rows(rows(pairs_df, "text_a", "text_b"), expected)

    words = ["", "a", "b🙂"]
    distances = [
        (t, w, brute_force.edit_distance(t, w)) for t, w in product(texts, words)
    ]
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    matches_df = join_within_edit_distance(
        df.filter("block = 1").select("text"), "text", words_df, "word", 2
    )
    assert_same_rows(rows(matches_df), [pair for pair in distances if pair[2] <= 2])


def test_exact_summary_matches_statistics_module(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(40) / 4 for _ in range(size)] for size in (1, 2, 3, 4, 501)
    }
    pairs = [(key, value) for key, group in groups.items() for value in [*group, None]]
    summary_df = exact_summary(
        spark.createDataFrame(pairs, "key int, value double"), ["key"], "value"
    )
    expected = [
        (key, len(group), statistics.mean(group), statistics.median(group), max(group))
        for key, group in groups.items()
    ]
    assert_same_rows(rows(summary_df), expected)


def test_stratified_sample_has_exact_size_and_is_deterministic(skewed):
    sampled_rows = rows(stratified_sample(skewed, "key", "id", 25), "key", "id")
    sizes = Counter(key for key, _ in sampled_rows)
    assert (sizes["hot"], sizes[None], sizes["4"]) == (25, 25, 20)
    resampled_df = stratified_sample(skewed.repartition(5, "time"), "key", "id", 25)
    assert set(rows(resampled_df, "key", "id")) == set(sampled_rows)


def test_row_changes_round_trip_with_complex_schema(spark):
    schema = "delta double, `a.b` array<int>, `c d` map<string,int>, e struct<t:timestamp_ntz>"
    unchanged = (math.nan, [1, None], {"x": 1, "y": 2}, (datetime(2024, 3, 10, 2, 30),))
    nulls = (None,) * 4
    empty = (None, [], {}, (None,))
    base_df = spark.createDataFrame(
        [unchanged, nulls, nulls, nulls, (1.0, [1, 2], None, None)], schema
    )
    current_df = spark.createDataFrame(
        [unchanged, nulls, empty, empty, (1.0, [2, 1], None, None)], schema
    )

    changes_df = row_changes.compute_row_changes(base_df, current_df)
    assert sorted(values(changes_df, "delta_")) == [-2, -1, 1, 2]
    for removals in (None, 3):
        restored_df = row_changes.apply_changes(base_df, changes_df, removals)
        assert restored_df.dtypes == current_df.dtypes
        assert sorted(map(repr, restored_df.collect())) == sorted(
            map(repr, current_df.collect())
        )
    assert rows(row_changes.compare_rows(base_df, current_df)) == [(5, 5, 3, 3)]


def test_expand_copies_produces_exact_counts(spark):
    chunk_size = row_changes.COPIES_PER_CHUNK
    counts = dict(
        enumerate(
            [-1, 0, 1, chunk_size, chunk_size + 1, 3 * chunk_size, 5 * chunk_size - 7]
        )
    )
    expanded_df = row_changes.expand_copies(
        spark.createDataFrame(counts.items(), "k int, n long"), "n"
    )
    assert dict(rows(expanded_df.groupBy("k").count())) == {
        k: n for k, n in counts.items() if n > 0
    }
