"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ludolake.analytics import reviews
from ludolake.cleaning.tables import REVIEWS_L
from ludolake.operators.graph import resident_edges
from ludolake.operators.joins import lookup
from ludolake.operators.ordered import RANGE_COLUMN, with_range_id
from ludolake.sources.datasets import ParquetExports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def hot_facts(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), F.hash("id").alias("load")
    )


def test_reviews_l_cleaning_uses_single_scan_without_shuffle(spark, tiny_store):
    plan = physical_plan(
        REVIEWS_L.clean(ParquetExports(spark, tiny_store).raw("reviews_l"))
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(app_id\)", plan)
    assert "weighted_vote_score" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_store):
    plan = physical_plan(reviews.most_helpful_reviews(spark, tiny_store))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.usefixtures("as_if_large")
def test_aqe_splits_skewed_partition_for_lookup_but_not_plain_join(
    hot_facts, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    dimension_df = hot_facts.groupBy("key").count()
    for join_fn, expect_skew_join in ((lookup, True), (type(hot_facts).join, False)):
        totals_df = (
            join_fn(hot_facts, dimension_df, "key").groupBy("key").sum("load", "count")
        )
        totals_df.collect()
        assert ("skew=true" in physical_plan(totals_df)) is expect_skew_join


@pytest.mark.usefixtures("as_if_large")
def test_range_partitions_stay_balanced_with_hot_key(hot_facts):
    sizes_df = with_range_id(hot_facts, ["key", "load"]).groupBy(RANGE_COLUMN).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 90_000 / 5


@pytest.mark.usefixtures("as_if_large")
def test_high_degree_node_edges_are_spread_across_partitions(spark, hot_facts):
    with resident_edges(hot_facts, "key") as join_edges:
        joined_df = join_edges(spark.range(1_000).toDF("key"))
        sizes_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        total_rows, max_partition_rows = sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == 90_000 and max_partition_rows < total_rows / 4
