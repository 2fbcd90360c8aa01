"""Data retention: limit table growth by moving old monthly loads to archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.names import file_date, file_network
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.toc import get_listed_sources
from ratebook.plans.warehouse import FILE_KEYS, Warehouse
from ratebook.scratch import materialize
from ratebook.sources.files import union_batches
from ratebook.sources.tables import create_empty_df

RETIRED = "retired"


def retire_old_loads(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Archive the files dated before ``cutoff``, except price files that are still listed or their network's latest.

    Returns one row per ``table_name`` and ``file_name``, with its ``action`` (undated, recent, listed, latest or
    retired), ``live_rows`` and ``archived_rows``. Rows are deleted only after they are archived, and data that
    retention decisions depend on is never archived, so an interrupted run can safely be restarted.
    """
    retention_plan = materialize(
        _with_action(_count_rows_per_file(warehouse), warehouse.toc.read(), cutoff)
    )
    for name, key in FILE_KEYS.items():
        to_archive = retention_plan.filter(
            (F.col("table_name") == name)
            & (F.col("action") == RETIRED)
            & (F.col("live_rows") > 0)
        )
        live_table = getattr(warehouse, name)
        files = Lookup(to_archive.select(F.col("file_name").alias(key)))
        if files.count:
            warehouse.archive_table(name).put_files(
                join_lookup(live_table.read(), files, [key], "left_semi"), files.rows
            )
            live_table.replace_files(
                create_empty_df(warehouse.spark, live_table.schema), files
            )
    return retention_plan.drop("live_rows", "archived_rows").join(
        _count_rows_per_file(warehouse), ["table_name", "file_name"]
    )


def _count_rows_per_file(warehouse: Warehouse) -> DataFrame:
    dfs = []
    for name, key in FILE_KEYS.items():
        for table, is_live in (getattr(warehouse, name), True), (
            warehouse.archive_table(name),
            False,
        ):
            table.recover()
            dfs.append(
                table.read()
                .select(F.lit(name), key, F.lit(is_live))
                .toDF("table_name", "file_name", "live")
            )
    counts = F.count_if("live").alias("live_rows"), F.count_if(~F.col("live")).alias(
        "archived_rows"
    )
    return union_batches(*dfs).groupBy("table_name", "file_name").agg(*counts)


def _with_action(files: DataFrame, toc: DataFrame, cutoff: date) -> DataFrame:
    current_toc = toc.filter(F.coalesce(file_date("filename") >= cutoff, F.lit(True)))
    listed_files = get_listed_sources(current_toc, []).select(
        F.col("source").alias("file_name"), F.lit(True).alias("listed")
    )
    date_col = file_date("file_name")
    network = file_network("file_name")
    has_prices = F.col("table_name") != "toc"
    network_window = Window.partitionBy(
        has_prices, network, F.when(network.isNull(), F.col("file_name"))
    )
    action = (
        F.when(date_col.isNull(), "undated")
        .when(date_col >= cutoff, "recent")
        .when(has_prices & F.col("listed"), "listed")
        .when(
            has_prices
            & network.isNotNull()
            & (date_col == F.max(date_col).over(network_window)),
            "latest",
        )
        .otherwise(RETIRED)
    )
    return files.join(listed_files, "file_name", "left").select(
        *files.columns, action.alias("action")
    )
