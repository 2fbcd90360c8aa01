"""Compare consecutive snapshots of a series, such as a network's monthly files.

Window partitions cover the dates of one series or one item, never all items in a series, so their size is
bounded by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import Lookup, join_lookup


@dataclass(frozen=True)
class Snapshots:
    """Dated snapshots of one or more series.

    ``rows`` has one row per series, date and item. ``dates`` lists each series' dates, including empty snapshots.
    """

    rows: DataFrame
    dates: DataFrame
    series: Sequence[str]
    date: str
    item: Sequence[str]

    @cached_property
    def calendar(self) -> Lookup:
        """Each series' snapshot dates with their ``previous_date`` and ``next_date``."""
        series_window = Window.partitionBy(*self.series).orderBy(self.date)
        adjacent_dates = {
            "previous_date": F.lag(self.date).over(series_window),
            "next_date": F.lead(self.date).over(series_window),
        }
        return Lookup(
            self.dates.select(*self.series, self.date)
            .distinct()
            .withColumns(adjacent_dates)
        )

    def steps(self, value_col: str) -> DataFrame:
        """Compare each pair of consecutive snapshots, returning one row per item present in either.

        Rows include ``previous_date``, the date column, ``old`` and ``new``. The last two hold the item's
        ``value_col``, or null where the item is absent.
        """
        item_window = Window.partitionBy(*self.series, *self.item).orderBy(self.date)
        in_previous_snapshot = F.lag(self.date).over(item_window) == F.col(
            "previous_date"
        )
        df = self._with_neighbors().withColumns(
            {
                "_before": F.when(
                    in_previous_snapshot, F.lag(value_col).over(item_window)
                ),
                "_ends": ~F.lead(self.date)
                .over(item_window)
                .eqNullSafe(F.col("next_date")),
            }
        )

        def build_transition(*fields: Column) -> Column:
            names = ("previous_date", self.date, "old", "new")
            return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

        from_previous = build_transition(
            F.col("previous_date"), F.col(self.date), F.col("_before"), F.col(value_col)
        )
        removal = build_transition(
            F.when(F.col("_ends"), F.col(self.date)),
            F.col("next_date"),
            F.col(value_col),
            F.lit(None),
        )
        transitions = df.select(
            *self.series, *self.item, F.inline(F.array(from_previous, removal))
        )
        return transitions.filter(F.isnotnull("previous_date"))

    def periods(self, value_col: str) -> DataFrame:
        """Build an SCD Type 2 history: one row per item and run of consecutive snapshots with the same ``value_col``.

        ``valid_from`` is the run's first date. ``valid_to`` is the series' next date after the run, or null if none.
        """
        keys = [*self.series, *self.item]
        item_window = Window.partitionBy(*keys).orderBy(self.date)
        in_previous_snapshot = F.lag(self.date).over(item_window) == F.col(
            "previous_date"
        )
        is_unchanged = in_previous_snapshot & (
            F.lag(value_col).over(item_window) == F.col(value_col)
        )
        return (
            self._with_neighbors()
            .withColumn(
                "_run", F.count_if(~is_unchanged.eqNullSafe(True)).over(item_window)
            )
            .groupBy(*keys, "_run")
            .agg(
                F.min(self.date).alias("valid_from"),
                F.max_by("next_date", self.date).alias("valid_to"),
                F.min(value_col).alias(value_col),
            )
            .drop("_run")
        )

    def _with_neighbors(self) -> DataFrame:
        return join_lookup(
            self.rows, self.calendar, [*self.series, self.date], nulls_match=True
        )
