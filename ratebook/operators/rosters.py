"""NPI lists, deduplicated across provider groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.hashing import fingerprint
from ratebook.operators.joins import Lookup, join_lookup
from ratebook.operators.prices import (
    PROVIDER_GROUP_KEY,
    rekey_by_file_id,
    rename_provider_join_keys,
    explode_npis,
)
from ratebook.scratch import materialize


class Rosters:
    """Maps each provider group in ``files`` to a ``roster`` (:attr:`groups`) and each roster to NPIs (:attr:`members`).

    Large health systems appear in many files, so their row count grows as NPIs times files. To avoid that, groups
    with identical NPI lists share a roster. A file's rows with a null group id form one group, and :attr:`members`
    may contain duplicates.
    """

    def __init__(self, providers: DataFrame, files: Lookup):
        npi_lists = rekey_by_file_id(
            rename_provider_join_keys(providers), files, "npi_lst"
        )
        fingerprints = materialize(
            npi_lists.groupBy(*PROVIDER_GROUP_KEY).agg(
                fingerprint(["npi_lst"]).alias("content")
            )
        )
        representatives = fingerprints.groupBy("content").agg(
            F.min(F.struct(*PROVIDER_GROUP_KEY)).alias("first")
        )
        rosters = Lookup(
            representatives.withColumn("roster", F.monotonically_increasing_id())
        )
        self.groups = Lookup(
            join_lookup(
                fingerprints, rosters.narrowed("content", "roster"), ["content"]
            ).drop("content")
        )
        roster_lists = join_lookup(
            npi_lists,
            rosters.narrowed("first.*", "roster"),
            PROVIDER_GROUP_KEY,
            nulls_match=True,
        )
        self.members = explode_npis(roster_lists).select("roster", "npi")
