"""OLAP operations on an additive measure: slice, dice, roll-up, drill-down and subtotals."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import union_all
from starwright.operators.ranking import top_k


@dataclass(frozen=True)
class Cube:
    """An immutable OLAP cube. Slicing, dicing and regrouping are lazy and return a new cube.

    `facts` is usually a fact table joined to its dimensions. Spark pushes slice and dice filters
    below those joins and prunes the columns that the cube does not use.
    """

    facts: DataFrame
    dimensions: tuple[str, ...]
    measure: str
    measure_type: str

    def slice(self, **filters) -> "Cube":
        """Filter each given dimension to a single value, keeping it in the output."""
        return self.dice(**{name: [value] for name, value in filters.items()})

    def dice(self, **filters: Collection) -> "Cube":
        """Filter each given dimension to a collection of values."""
        facts = self.facts
        for name, values in filters.items():
            facts = facts.filter(F.col(name).isin(*values))
        return replace(self, facts=facts)

    def regroup(self, level: str, to: str) -> "Cube":
        """Roll up or drill down by replacing a dimension with a coarser or finer attribute."""
        if level not in self.dimensions:
            raise ValueError(
                f"{level!r} is not one of the dimensions {self.dimensions}"
            )
        dimensions = tuple(to if name == level else name for name in self.dimensions)
        return replace(self, dimensions=dimensions)

    def cells(self) -> DataFrame:
        """Sum the measure for each combination of dimension values."""
        return self.facts.groupBy(*self.dimensions).agg(self._total())

    def best_cells(self, k: int) -> DataFrame:
        """Return the `k` cells with the largest totals."""
        return top_k(self.cells(), self.measure, k)

    def subtotals(self, levels: Sequence[Sequence[str]] | None = None) -> DataFrame:
        """Sum the measure for each grouping set in `levels` (default: all dimension subsets).

        A null dimension means "all". The facts are pre-aggregated into cells, and only those are
        expanded per grouping set. As in standard SQL, the grand total has a row even if the
        facts are empty.
        """
        if levels is None:
            sizes = range(len(self.dimensions) + 1)
            levels = [
                level for size in sizes for level in combinations(self.dimensions, size)
            ]
        if not levels or not all(
            set(level) <= set(self.dimensions) for level in levels
        ):
            raise ValueError(
                f"Give one or more levels made of the dimensions {self.dimensions}"
            )

        cells_df = self.cells()
        subtotal_dfs = [cells_df.limit(0)]
        if grouping_sets := [list(level) for level in levels if level]:
            subtotal_dfs.append(
                cells_df.groupingSets(grouping_sets, *self.dimensions).agg(
                    self._total()
                )
            )
        if not all(levels):
            subtotal_dfs.append(cells_df.agg(self._total()))
        return union_all(subtotal_dfs)

    def _total(self) -> Column:
        return F.sum(self.measure).cast(self.measure_type).alias(self.measure)
