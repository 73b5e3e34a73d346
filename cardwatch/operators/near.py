"""Pairs of rows that lie close to each other in several numbers at once, found without comparing all rows.

The numbers span a grid. Each row lies in one cell, and looks for partners in
the cells that its surroundings reach, mostly that one alone. Cells are much
wider than the surroundings, and the more numbers span the grid, the fewer rows
share a cell, so dense regions are split as finely as their rows differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """One number of a row: a partner's may be up to ``below`` lower or ``above`` higher.

    ``strict`` leaves out differences of exactly that size. ``grid`` tells
    whether the number spans the grid.
    """

    column: str
    below: float
    above: float
    strict: bool = False
    grid: bool = True

    @property
    def width(self) -> float:
        """Cells are wide enough that few surroundings reach into a second one."""
        return 8 * (self.below + self.above)

    def cell(self, value: Column) -> Column:
        return F.floor(value / F.lit(self.width))

    def reached(self) -> Column:
        """The cells that a row's surroundings touch, a little widened for rounding."""
        value, slack = F.col(self.column), F.abs(F.col(self.column)) * F.lit(1e-12) + F.lit(1e-9)
        return F.array_distinct(F.array(self.cell(value - F.lit(self.below) - slack), self.cell(value + F.lit(self.above) + slack)))

    def holds(self, own: Column, other: Column) -> Column:
        down, up = own - other, other - own
        if self.strict:
            return (down < F.lit(self.below)) & (up < F.lit(self.above))
        return (down <= F.lit(self.below)) & (up <= F.lit(self.above))


def near_pairs(rows: DataFrame, key: str, bands: Sequence[Band], partner_first: Sequence[str] = ()) -> DataFrame:
    """Every row with each partner: the columns of ``rows``, and those of the partner prefixed by ``near_``.

    A row is no partner of itself; ``key`` is distinct. ``rows`` holds finite
    numbers without nulls in the banded columns. With ``partner_first``, only
    partners that come before the row in the order of these columns are found;
    else each pair is found from one side, the partner having the smaller key.
    """
    grid = [b for b in bands if b.grid]
    cells = [f"_cell_{i}" for i in range(len(grid))]
    looking = rows
    for name, band in zip(cells, grid, strict=True):
        looking = looking.withColumn(name, F.explode(band.reached()))
    found = rows.select(*[F.col(c).alias(f"near_{c}") for c in rows.columns],
                        *[b.cell(F.col(b.column)).alias(n) for n, b in zip(cells, grid, strict=True)])
    order = list(partner_first) or [key]
    before = F.struct(*[F.col(f"near_{c}") for c in order]) < F.struct(*order)
    close = before
    for band in bands:
        close = close & band.holds(F.col(band.column), F.col(f"near_{band.column}"))
    return looking.join(found, cells).filter(close).drop(*cells)
