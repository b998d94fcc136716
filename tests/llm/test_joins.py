"""Test salted joins, the Bloom filter and connected components."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallymill.llm import bloom
from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.components import connected_components
from tallymill.llm.frames import (
    checkpoint,
    freeing_shuffle_files,
    salted_join,
    with_group_aggregates,
)
from tests.llm.support import smallest_reachable
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(30_000).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 30_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 4
    )


def test_adds_group_aggregates_to_every_hot_key_row(skewed):
    result_df = with_group_aggregates(skewed, "key", members=count("*"))
    assert collect_sorted_rows(result_df.groupBy("members").count()) == [
        (1, 10_000),
        (10_000, 10_000),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloomFilter(spark.range(5_000), "id", 5_000)
    probe_df = spark.range(105_000)
    hits_df = bloom_filter.possible_hits(probe_df)
    misses_df = bloom_filter.certain_misses(probe_df)
    assert misses_df.filter("id < 5000").isEmpty()
    assert (
        5_000 < hits_df.count() < 6_000
        and hits_df.count() + misses_df.count() == 105_000
    )
    assert (
        "Exchange" not in get_physical_plan(misses_df).partition("BroadcastHashJoin")[0]
    )


def test_bloom_filter_at_size_limit_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 2)
    bloom_filter = BlockedBloomFilter(spark.range(5_000), "id", 5_000)
    assert (
        bloom_filter.block_count == 2
        and bloom_filter.certain_misses(spark.range(5_000)).isEmpty()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(1_000 + n, 1_250) for n in range(500)]
    random_edges = [tuple(rng.sample(range(-300, 0), 2)) for _ in range(150)]
    edges = chain_edges + star_edges + random_edges + random_edges[:9]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_concurrent_checkpoints_do_not_block_and_last_exit_restores_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ThreadPoolExecutor(1) as pool, freeing_shuffle_files(spark):
        assert (
            pool.submit(checkpoint, spark.range(3), "beside").result(timeout=60).count
            == 3
        )
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
