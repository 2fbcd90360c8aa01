"""Tests for physical plan properties that matter at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratebook import scratch
from ratebook.operators.in_network import flatten_in_network_rates, flatten_inline_rates
from ratebook.operators.joins import join_lookup, join_partners
from ratebook.operators.prices import compute_tin_prices
from ratebook.plans.warehouse import Layout, Warehouse
from ratebook.queries import catalog, prices, quality, steps
from ratebook.queries.dataset import read_tables
from ratebook.sources.documents import read_in_network
from ratebook.sources.files import flat_map_files, list_files
from tests.samples import (
    make_provider_group,
    make_in_network_document,
    item,
    price,
    make_rate,
    write_files,
)
from tests.support import get_dataset_path, settings, tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        steps.flatten_toc,
        steps.flatten_provider_references,
        steps.flatten_in_network_rates,
        steps.flatten_allowed_amounts,
    ],
)
def test_flattening_avoids_python_udfs_and_shuffles(spark, plan_of, query):
    plan = plan_of(query(spark, get_dataset_path("sf0.001")))
    assert "Generate" in plan
    assert not re.search(r"Python|Arrow|Cartesian|NestedLoop|\bExchange", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, plan_of):
    data_dir = get_dataset_path("sf0.001")
    for query in (
        catalog.landing_inventory,
        catalog.download_backlog,
        quality.file_load_reconciliation,
    ):
        assert not re.search(
            r"ReadSchema: .*(content|body):",
            plan_of(query(spark, data_dir), "formatted"),
        )
    assert "StringContains(employer" in plan_of(
        steps.employer_files(spark, data_dir), "formatted"
    )
    assert "GreaterThan(negotiated_rate,0.0)" in plan_of(
        prices.rate_statistics_by_code(spark, data_dir), "formatted"
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(prices.cheapest_providers_per_code(spark, get_dataset_path("sf0.001"))),
    )


def test_broadcast_decision_uses_actual_size_not_estimate(spark, plan_of):
    underestimated_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(50_000))).alias("id")
    )
    for threshold, expected_join in [
        (10**6, "BroadcastHashJoin"),
        (10**5, "SortMergeJoin"),
    ]:
        with settings(spark, {"spark.ratebook.broadcastBytes": str(threshold)}):
            assert expected_join in plan_of(
                join_lookup(spark.range(10**9), underestimated_df, ["id"])
            )


@pytest.mark.parametrize("join", [join_lookup, join_partners])
def test_skew_join_splits_hot_key_when_right_side_is_too_large_to_broadcast(
    spark, plan_of, join
):
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"),
        F.md5(F.hex("id")),
    )
    conf = {
        "spark.ratebook.broadcastBytes": "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, conf):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "broadcast_bytes, facts", [(1_000, 3), (10**7, 200)], ids=["shuffled", "broadcast"]
)
def test_high_fanout_join_key_is_distributed_across_tasks(
    spark, broadcast_bytes, facts
):
    right_df = spark.range(20_000).select(F.lit("hot").alias("key"), "id")
    single_partition_df = spark.range(facts, numPartitions=1).select(
        F.lit("hot").alias("key"), F.col("id").alias("fact")
    )
    conf = {
        "spark.ratebook.broadcastBytes": str(broadcast_bytes),
        "spark.ratebook.partnersPerTask": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        assert (
            get_largest_partition_fraction(
                join_partners(single_partition_df, right_df, ["key"])
            )
            < 0.25
        )


@pytest.mark.parametrize(
    "rates",
    [
        [make_rate([1, 2], price(i)) for i in range(3_000)],
        [make_rate(list(range(500)), *map(price, range(100)))],
    ],
    ids=["one_huge_item", "one_huge_rate"],
)
def test_single_file_is_flattened_across_many_tasks(spark, tmp_path, rates):
    folder = write_files(
        tmp_path, {"big.json.gz": make_in_network_document(item("1", *rates))}
    )
    with settings(
        spark,
        {"spark.ratebook.pieceBytes": "5000", "spark.ratebook.rowsPerTask": "500"},
    ):
        documents = read_in_network(list_files(spark, folder))
        assert (
            get_largest_partition_fraction(
                flatten_in_network_rates(documents.parts(), documents.fans_out)
            )
            < 0.25
        )


def test_single_inline_rate_is_flattened_across_many_tasks(spark, tmp_path):
    inline_rate = {
        "provider_groups": [make_provider_group(str(tin)) for tin in range(500)],
        "negotiated_prices": [price(1)] * 100,
    }
    folder = write_files(
        tmp_path, {"big.json.gz": make_in_network_document(item("1", inline_rate))}
    )
    with settings(spark, {"spark.ratebook.rowsPerTask": "500"}):
        parts = read_in_network(list_files(spark, folder)).parts(with_unsupported=True)
        assert get_largest_partition_fraction(flatten_inline_rates(parts)) < 0.25


def test_file_listing_is_distributed_and_large_files_get_dedicated_tasks(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {f"{i}.gz": bytes(200 if i < 12 else 1) for i in range(400)}
    )
    conf = {
        "spark.ratebook.largeFileBytes": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        listing = list_files(spark, folder)
        sizes = flat_map_files(
            listing, lambda file: [(file["size_bytes"],)], "size BIGINT"
        )
        partition_stats = tuples(
            sizes.groupBy(F.spark_partition_id()).agg(F.max("size"), F.count("*"))
        )
        assert get_largest_partition_fraction(listing) < 0.25
    assert [
        num_files for _, max_size, num_files in partition_stats if max_size == 200
    ] == [1] * 12


def test_provider_rows_are_built_without_reading_staged_rates(spark, plan_of):
    read_schemas = re.findall(
        "ReadSchema: .*",
        plan_of(
            steps.flatten_provider_references(spark, get_dataset_path("sf0.001")),
            "formatted",
        ),
    )
    assert read_schemas and all(
        "provider_references" in schema and "in_network" not in schema
        for schema in read_schemas
    )


def test_tin_prices_use_single_join_and_single_shuffle_by_group(spark, plan_of):
    plan = plan_of(
        compute_tin_prices(
            *read_tables(
                spark, get_dataset_path("sf0.001"), "stored_rates", "stored_providers"
            )
        )
    )
    assert plan.count("Join") == plan.count("Exchange hashpartitioning(_group") == 1


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_session)


def test_path_without_scheme_resolves_against_default_filesystem(spark):
    cluster_session = spark.newSession()
    cluster_session.conf.set("fs.defaultFS", "hdfs://namenode.example:8020")
    warehouse = Warehouse(
        cluster_session, "/prices", Layout(archive_folder="s3a://bucket/archive")
    )
    assert warehouse.landing_folder == "hdfs://namenode.example:8020/prices/landing"
    assert (
        warehouse.rates.path == "hdfs://namenode.example:8020/prices/in_network_rates"
    )
    assert warehouse.archive_folder == "s3a://bucket/archive"
    assert Warehouse(spark, "/prices").landing_folder == "/prices/landing"
