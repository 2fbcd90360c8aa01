"""Detect schema drift by profiling the keys and types used in published documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import join_lookup
from ratebook.operators.json_values import flatten_json_values, read_root_values
from ratebook.scratch import materialize
from ratebook.sources.files import union_batches
from ratebook.sources.pieces import UNSPLITTABLE

log = logging.getLogger(__name__)

# Deep enough for the published schemas; more deeply nested values need additional passes.
_MAX_DEPTH_PER_PASS = 11


def json_field_census(files_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Count ``occurrences`` and distinct ``documents`` per kind, key path and JSON type.

    Includes every file that is a single JSON object. Paths join keys with ``.`` and mark array elements with ``[]``.
    """
    passes = [
        _count_values(
            read_root_values(files_by_kind).withColumn("occurrences", F.lit(1))
        )
    ]
    while not (nested_values := passes[-1].filter(F.isnotnull("value"))).isEmpty():
        passes.append(
            _count_values(
                nested_values.drop("json_type").withColumn(
                    "value", F.parse_json("value")
                )
            )
        )

    read_errors = passes[0].filter(F.isnotnull("fault"))
    if unsplittable_file := read_errors.filter(F.col("fault") == UNSPLITTABLE).first():
        log.warning(
            "the census leaves out files that cannot be cut, such as %s",
            unsplittable_file.file_name,
        )
    is_owned_by_chunk = F.col("depth") >= F.greatest("own_depth", F.lit(1))
    values = union_batches(*passes).filter(F.isnotnull("json_type") & is_owned_by_chunk)
    return (
        join_lookup(
            values,
            read_errors.select("kind", "file_name").distinct(),
            ["kind", "file_name"],
            "left_anti",
        )
        .groupBy("kind", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("file_name").alias("documents"),
        )
    )


def _count_values(values: DataFrame) -> DataFrame:
    """Count values per file, path and JSON type. Values not yet flattened keep their ``value`` as a JSON string."""
    group_keys = "kind", "file_name", "fault", "own_depth", "path", "depth"
    grouped = flatten_json_values(values, _MAX_DEPTH_PER_PASS).groupBy(
        *group_keys, "about.json_type", F.to_json("value").alias("value")
    )
    return materialize(grouped.agg(F.sum("occurrences").alias("occurrences")))
