"""Test the generic operators against brute-force results, using random rows with a hot key."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fundtrail.operators.edit_distance import find_candidate_pairs, edit_distance_join
from fundtrail.operators.frames import collect_distinct_values, create_local_df
from fundtrail.operators.graph import find_nearest_sources
from fundtrail.operators.joins import fan_out_join, lookup_join, salted_join
from fundtrail.operators.linear_flow import propagate_flow
from fundtrail.operators.ordering import (
    first_row_per_group,
    with_running_totals,
    slice_rows,
    top_n_per_group,
)
from fundtrail.operators.sampling import sample_with_replacement
from fundtrail.operators.set_overlap import set_similarity_join
from tests.brute_force import edit_distance
from tests.compare import assert_rows
from tests.usage import usage_of


def make_skewed_df(spark, num_rows):
    """Return a DataFrame with `id` and `key` columns, where a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def test_lookup_join_splits_hot_key_when_table_is_too_large_to_broadcast(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = make_skewed_df(spark, 90_000)
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.sum("id"))
    )
    assert min(joined_df.collect())[:2] == (0, 30_060)
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_fan_out_join_matches_inner_join(spark, broadcast_limit):
    left_df = make_skewed_df(spark, 6000)
    right_df = spark.range(40).selectExpr("nullif(id % 4, 3) AS key", "id AS other")
    assert_rows(
        fan_out_join(left_df, right_df, ["key"], broadcast_limit),
        left_df.join(right_df, "key").collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    joined_df = salted_join(
        make_skewed_df(spark, 30_000),
        spark.range(6).selectExpr("id % 2 AS key"),
        ["key"],
        rows_per_salt=100,
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_first_row_per_group_preserves_entire_row(spark):
    rows = [(2, "a", "x"), (1, "a", None), (4, None, "y"), (3, None, "z")]
    df = create_local_df(spark, rows, "row_no int, k string, v string")
    assert_rows(first_row_per_group(df, ["k"]), [("a", None), (None, "z")])


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(make_skewed_df(spark, 3000), ["key"], [F.desc("id")], 2)
    assert_rows(top_df.filter("key = 0").select("id", "place"), [(2997, 1), (2994, 2)])
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 50}"]), n, rng.choice([None, -3, 5]))
        for n in range(3000)
    ]
    expected, running_totals = [], defaultdict(int)
    for key, n, value in rows:
        running_totals[key] += value or 0
        expected.append((key, n, value, running_totals[key]))
    unordered_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, n int, value int"
    )
    assert_rows(
        with_running_totals(unordered_df, ["key"], ["n"], so_far=F.col("value")),
        expected,
    )


def test_slice_rows_handles_unevenly_spaced_sort_keys(spark):
    sort_keys = sorted({(-1) ** n * n**5 for n in range(2000)})
    df = create_local_df(
        spark,
        [(group, key) for group in (1, 2) for key in sort_keys[::group]],
        "g int, n bigint",
    )
    expected = [
        (g, n, position)
        for g in (1, 2)
        for position, n in enumerate(sort_keys[::g][700:1200], start=701)
    ]
    assert_rows(slice_rows(df, ["g"], "n", F.lit(700), F.lit(500)), expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def draw_sample(num_partitions, seed):
        df = spark.range(400, numPartitions=num_partitions)
        return sorted(sample_with_replacement(df, [], "id", 300, seed).collect())

    sample = draw_sample(1, seed=1)
    assert sample == draw_sample(7, seed=1) != draw_sample(7, seed=2)
    expected_distinct = 400 * (1 - (399 / 400) ** 300)
    assert abs(len({row.id for row in sample}) - expected_distinct) < 25


def test_collect_distinct_values_handles_high_cardinality(spark):
    assert sorted(collect_distinct_values(spark.range(12_000), "id")) == list(
        range(12_000)
    )


@pytest.mark.parametrize(
    "min_shared, min_jaccard, min_size", [(3, 0.0, 1), (1, 0.5, 3), (1, 0.7, 1)]
)
def test_set_similarity_join_finds_all_matching_pairs(
    spark, min_shared, min_jaccard, min_size
):
    rng = random.Random(2)
    weights = [1 / (item + 1) for item in range(30)]
    sets = {
        (year, n): rng.choices(range(30), weights, k=rng.randint(1, 14))
        for year in (1, 2)
        for n in range(120)
    }
    members = [
        (*set_key, item) for set_key, items in sets.items() for item in [*items, None]
    ]

    expected = []
    for ((year, a), items_a), ((other_year, b), items_b) in combinations(
        sets.items(), 2
    ):
        set_a, set_b = set(items_a), set(items_b)
        shared_count = len(set_a & set_b)
        jaccard = len(set_a & set_b) / len(set_a | set_b)
        is_comparable = year == other_year and min(len(set_a), len(set_b)) >= min_size
        if is_comparable and shared_count >= min_shared and jaccard >= min_jaccard:
            expected.append((year, a, b, shared_count, len(set_a), len(set_b), jaccard))

    members_df = create_local_df(spark, members, "year int, owner int, thing int")
    assert len(expected) > 20
    assert_rows(
        set_similarity_join(
            members_df, "year", "owner", "thing", min_shared, min_jaccard, min_size
        ),
        expected,
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_matches_across_name_lengths(spark, max_edits):
    rng = random.Random(3)
    alphabet = "ETAOINSRH9 é𝔘x"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lengths = [1, 2, 3, 20, *range(46, 53), 120] * 3
    right_names = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    left_names = {add_typos(name) for name in sorted(right_names) for _ in range(8)}
    candidate_pairs = [
        (a, b)
        for a in left_names
        for b in right_names
        if abs(len(a) - len(b)) <= max_edits
    ]
    expected = [
        (a, b, edits)
        for a, b in candidate_pairs
        if (edits := edit_distance(a, b)) <= max_edits
    ]

    input_dfs = create_local_df(spark, zip(left_names), "a string"), create_local_df(
        spark, zip(right_names), "b string"
    )
    assert_rows(edit_distance_join(*input_dfs, max_edits), expected)


def test_blocking_prunes_most_pairs_of_long_numbered_names(spark):
    def make_numbered_names(prefix, column):
        return spark.range(20_000).select(F.concat(F.lit(prefix), "id").alias(column))

    # The union name is fictional.
    right_df = make_numbered_names(
        "AMALGAMATED BROTHERHOOD OF KELWICK TIMBER WORKERS LOCAL ", "b"
    )
    left_df = make_numbered_names(
        "AMALGAMATED BROTHERHOD OF KELWICK TIMBER WORKERS LOCAL ", "a"
    )
    assert find_candidate_pairs(left_df, right_df, max_edits=2).count() < 20_000**2 / 10


def test_propagate_flow_distributes_hub_fan_out_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    edges_df = spark.range(3000).selectExpr(
        "0 AS scope", "-1L AS src", "id AS dst", "1D AS weight", "id < 0 AS leads_on"
    )
    pending_df = spark.range(300).selectExpr(
        "0 AS scope", "-1L AS node", "id AS label", "1D AS pending"
    )
    partition_sizes = [
        row["count"]
        for row in propagate_flow(edges_df, pending_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 900_300
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_lookup_join_avoids_temp_column_name_collisions(spark):
    df = spark.range(2).selectExpr("id", "'own' AS _KEY")
    lookup_df = spark.range(1).selectExpr("id", "'listed' AS _key_")
    assert_rows(
        lookup_join(df, lookup_df, ["id"]), [(0, "own", "listed"), (1, "own", None)]
    )


def test_label_propagation_does_not_refetch_graph_on_every_iteration(spark):
    edges_df = spark.range(1, 100_000).selectExpr(
        "0 AS scope", "id div 50 AS src", "id AS dst"
    )
    with usage_of(spark) as usage:
        nearest_df = find_nearest_sources(
            edges_df, spark.range(1).selectExpr("0 AS scope", "id AS node")
        )
        assert_rows(
            nearest_df.groupBy("distance").count(),
            [(0, 1), (1, 49), (2, 2450), (3, 97_500)],
        )
    assert 0 < usage.fetched_bytes < 1_000_000
