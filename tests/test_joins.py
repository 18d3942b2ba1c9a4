import pytest
from pyspark.sql import functions as F

from rosterlake.operators.joins import (
    Lookup,
    Salting,
    BloomFilter,
    two_sided_salted_join,
    salted_join,
    with_scan_position,
)
from tests.support import physical_plan, collect_sorted_rows, settings

ROW_COUNT = 24_000


@pytest.fixture(scope="module")
def facts(spark):
    """Build skewed facts: a third of the rows have key 0, and a tenth of the rest a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 2000 END AS key"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(0, 2000, 2).selectExpr("id AS key", "repeat('n', 100) AS name")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, names, how):
    salted = salted_join(facts, names, ["key"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(names, "key", how)
    )


@pytest.mark.parametrize("copies", [False, True])
def test_hot_key_is_distributed_across_salt_buckets(facts, copies):
    df = with_scan_position(facts.select("key").coalesce(1)) if copies else facts
    salting = Salting(df, ["key"])
    bucket_counts = salting.spread(df).groupBy(salting.join_keys).count()
    assert bucket_counts.select(F.max("count")).first()[0] < ROW_COUNT / 8


def test_only_hot_keys_are_replicated(facts, names):
    assert Salting(facts, ["key"]).replicate(names).count() == names.count() + 7


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("store_counts", [False, True])
def test_large_lookup_detects_hot_keys_in_facts(facts, names, store_counts):
    salting = Lookup(names, ["key"]).salting_of(facts, store_counts)
    assert salting.replicate(names).count() == names.count() + 7


def test_broadcast_lookup_skips_salting(facts, names):
    assert Lookup(names, ["key"]).salting_of(facts, store_counts=True) is None


@pytest.mark.parametrize(
    "limit, fits", [("200kb", True), ("50kb", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_threshold(
    spark, facts, names, limit, fits
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        renamed = facts.withColumnRenamed("key", "other")
        joined = Lookup(names, ["key"]).join(
            renamed, on=["other"], where=F.expr("id < 100")
        )
        expected = renamed.join(names, F.expr("other = key AND id < 100"), "left").drop(
            "key"
        )
        assert ("Broadcast" in physical_plan(joined)) == fits
        assert collect_sorted_rows(joined) == collect_sorted_rows(expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("swap", [False, True])
def test_two_sided_salted_join_handles_skew_on_either_side(spark, facts, swap):
    small_side = facts.filter("id < 5").withColumnRenamed("id", "other")
    sides = (small_side, facts) if swap else (facts, small_side)
    condition = F.expr("id != other")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = two_sided_salted_join(*sides, ["key"], condition).select(
            "key", "id", "other"
        )
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            facts.join(small_side, "key").filter(condition)
        )
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.select(F.max("count") / F.sum("count")).first()[0] < 0.4


@pytest.mark.parametrize("count", [0, 10_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    bloom_filter = BloomFilter(spark.range(count), ["id"])
    facts = spark.range(100_000)
    candidates = bloom_filter.passed(facts)
    assert candidates.filter(F.col("id") < count).count() == count
    assert (
        100_000 - bloom_filter.stopped(facts).count()
        == candidates.count()
        < count + 1000
    )
