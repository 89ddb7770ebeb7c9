"""A multi-resolution planar grid that turns spatial joins into equi-joins on cells.

Each shape's cell size is derived from its extent, so it covers a bounded number of cells however large it is.
Cell sizes increase by factors of four; in practice a layer uses one or two of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstrata.functions.sql import literal

CELL_COLUMNS = ["_row", "_column", "_size"]

# Minimum cell sizes suited to city districts, in grid metres and in degrees. Powers of two keep division exact.
MIN_CELL_SIZE_M = 128.0
MIN_CELL_SIZE_DEGREES = 2.0**-9


def cell_size(extent: str, min_cell_size: float, cells_across: int | str) -> str:
    """Return SQL for the smallest cell size at which `extent` spans at most `cells_across` cells."""
    level = f"greatest(0, ceil(log(4, {extent} / {cells_across} / {literal(min_cell_size)})))"
    return f"{literal(min_cell_size)} * pow(4, {level})"


def cell_range(low: str, high: str) -> str:
    """Return SQL for the grid row or column indices that a coordinate range covers, at cell size `_size`."""
    return f"sequence(floor({low} / _size), floor({high} / _size))"


def collect_cell_sizes(sized_df: DataFrame) -> str:
    """Collect the distinct `_size` values into a SQL array literal. Ten sizes cover building to global scale."""
    sizes = sorted(row[0] for row in sized_df.select("_size").distinct().collect())
    return f"CAST(array({', '.join(map(literal, sizes))}) AS ARRAY<DOUBLE>)"


def join_cells(
    left: DataFrame, right: DataFrame, condition: str = "true", how: str = "inner"
) -> DataFrame:
    """Join on the grid cell and `condition`, then drop the cell columns."""
    renames = {column: f"_right{column}" for column in CELL_COLUMNS}
    same_cell = " AND ".join(
        f"{left_column} = {right_column}"
        for left_column, right_column in renames.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(renames), F.expr(f"{same_cell} AND {condition}"), how
    )
    return joined_df.drop(*CELL_COLUMNS, *renames.values())
