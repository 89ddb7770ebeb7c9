"""Merge policies that reduce an append-only table to one row per key.

Merging a subset of the rows first does not change the final result, so tables can be compacted incrementally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns
from mapstrata.operators.ordering import distinct_on


@dataclass(frozen=True)
class MergePolicy:
    """Deduplicate rows by `keys`, keeping the first according to `order`.

    Without an `order`, rows are aggregated instead: `max_*` columns take the maximum and the rest are summed.
    Merged rows that fail the `needed` predicate are dropped. Those that fail `shown` are kept but hidden from readers.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    needed: str = "true"
    shown: str = "true"

    def combine(self, df: DataFrame) -> DataFrame:
        if self.order:
            return distinct_on(df, self.keys, self.order).filter(self.needed)
        measures = [column for column in df.columns if column not in self.keys]
        aggregates = aliased_columns(
            **{
                name: f"{'max' if name.startswith('max_') else 'sum'}({name})"
                for name in measures
            }
        )
        return df.groupBy(*self.keys).agg(*aggregates).filter(self.needed)
