"""Transformations for the table of contents (TOC), which maps plans to price files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.elements import combine_structure_files
from ratebook.functions.fields import field_or_default, evaluate_once
from ratebook.functions.names import file_date, file_employer
from ratebook.functions.urls import file_key, url_file_name
from ratebook.operators.partitioning import repartition_for_explode
from ratebook.schemas import PLAN_COLUMNS

# The description value that identifies a plan's out-of-network file in the table of contents.
ALLOWED_AMOUNT_DESCRIPTION = "allowed amount file"


def flatten_toc(parts: DataFrame, high_fanout: bool = False) -> DataFrame:
    """Flatten TOC documents to one row per plan and file within each reporting structure.

    A document's ``file_name`` may be a URL; the date and employer are parsed from its last segment. With
    ``high_fanout``, reporting structures that explode into many rows are distributed across tasks.
    """
    filename = url_file_name("file_name")
    documents = parts.select(
        filename.alias("filename"),
        file_date(filename).alias("date"),
        file_employer(filename).alias("employer"),
        field_or_default("reporting_entity_name", "").alias("entity_name"),
        field_or_default("reporting_entity_type", "").alias("entity_type"),
        "reporting_structure",
    )
    structures = documents.select("*", F.inline("reporting_structure")).drop(
        "reporting_structure"
    )
    return explode_plan_file_pairs(structures, high_fanout).select(
        *schemas.columns(schemas.TOC)
    )


def explode_plan_file_pairs(
    structures: DataFrame, high_fanout: bool = False
) -> DataFrame:
    """Explode each reporting structure into the Cartesian product of its plans and files."""
    files = combine_structure_files(
        F.col("in_network_files"), F.col("allowed_amount_file")
    )
    with_files = structures.withColumn("files", files).drop(
        "in_network_files", "allowed_amount_file"
    )
    if high_fanout:
        with_files = repartition_for_explode(with_files, "reporting_plans", "files")
    plans = with_files.select("*", F.inline("reporting_plans")).drop("reporting_plans")
    return plans.select("*", F.inline("files")).drop("files")


def filter_by_employer(toc: DataFrame, substring: str) -> DataFrame:
    """Keep rows whose employer contains the literal ``substring``."""
    return toc.filter(F.col("employer").contains(substring))


def filter_allowed_amount_entries(toc: DataFrame) -> DataFrame:
    return toc.filter(F.col("description") == ALLOWED_AMOUNT_DESCRIPTION)


def select_plan_metadata(toc: DataFrame) -> DataFrame:
    """Select the file key (``fn``), TOC document date and name, and plan columns of each row with a location."""
    with_location = toc.filter(F.isnotnull("location"))
    return with_location.select(
        evaluate_once(file_key("location")).alias("fn"),
        "date",
        "filename",
        *PLAN_COLUMNS,
    )


def latest_plan_agg() -> Column:
    """Return an aggregate that picks the latest plan metadata record as a whole, regardless of row order."""
    return F.max(F.struct("date", "filename", *PLAN_COLUMNS))


def get_latest_plan_per_file(toc: DataFrame) -> DataFrame:
    """Return only the latest plan for each allowed-amount file, even if many plans share the file."""
    by_file = select_plan_metadata(filter_allowed_amount_entries(toc)).groupBy("fn")
    return by_file.agg(*(latest_plan_agg()[name].alias(name) for name in PLAN_COLUMNS))


def get_listed_sources(toc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct file keys (``source``) listed for each combination of ``keys``."""
    locations = toc.filter(F.isnotnull("location")).select(*keys, "location").distinct()
    return locations.select(
        *keys, evaluate_once(file_key("location")).alias("source")
    ).distinct()
