"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that give each source its target word count, entropy balancing (Hainmueller, 2012)
chooses those closest, in relative entropy, to sampling every document once. They have the form
`min(max_copies, exp(tilt * size))`, where each source's `tilt` is the Lagrange multiplier of its word count constraint.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.functions.sql import literal
from mapstrata.llm.corpus import (
    nest_row,
    count_words,
    choose_join_strategy,
    with_row_number,
    unnest_row,
    uniform,
)
from mapstrata.operators.ordering import with_running_total

type Weights = Callable[[DataFrame], DataFrame]
"""Adds a non-negative `weight` column to a DataFrame with one row per `source` and its `source_size`."""

_MAX_NEWTON_STEPS = 60
_TOLERANCE = 1e-6


def fixed_weights(
    source_weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign each source its weight from `source_weights`, or `default` if it isn't listed."""
    if min([default, *source_weights.values()]) < 0:
        raise ValueError("A weight can't be negative")
    cases = "".join(
        f" WHEN source <=> {literal(name)} THEN {float(weight)}D"
        for name, weight in source_weights.items()
    )
    weight = (
        f"CASE{cases} ELSE {float(default)}D END" if cases else f"{float(default)}D"
    )
    return lambda sources: with_columns(sources, weight=weight)


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, in code point order with nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    weight = f"array({', '.join(f'{float(value)}D' for value in cycle)})[int(nth % {len(cycle)})]"
    return lambda sources: with_columns(
        with_row_number(sources, [], ["source IS NULL", "source"], "nth"), weight=weight
    )


class CorpusMix:
    """Compute how many times to sample each document (`doc_id`, `source`, `text`). The constructor runs Spark jobs eagerly.

    A budget of `total_share` times the corpus word count is split across sources by weight. No document is sampled more
    than `max_copies` times, so a target is capped at that multiple of its source's size, and the excess is redistributed
    to the other sources by weight.

    With `length_power` 1, entropy is measured per document, so the rates of long documents change the most. With 0 it
    is measured per word, and all documents in a source get the same rate.

    Rates are rounded up or down so that a source misses its target by at most half its longest document.
    Results are deterministic. Null sources and ids are treated as ordinary values, and documents without words are never
    sampled. Rows with the same id, source and text are rounded together, as if they were one long document. Empty input
    gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        total_share: float = 1.0,
        max_copies: int = 3,
        length_power: float = 1.0,
        seed: int = 0,
    ) -> None:
        if total_share < 0 or max_copies < 1 or not 0 <= length_power <= 1:
            raise ValueError(
                "Need total_share >= 0, max_copies >= 1 and a length_power from 0 to 1"
            )
        self._max_copies = max_copies
        self._leverage = f"pow(size, {float(length_power)}D)"
        self._rate = f"""CASE
            WHEN size = 0 OR target = 0 THEN 0D
            WHEN target >= {max_copies} * source_size THEN {max_copies}
            ELSE least(exp(tilt * {self._leverage}), {max_copies}) END"""
        draw = uniform(str(seed), "doc_id", "text")
        self._docs = nest_row(
            docs,
            doc_id="doc_id",
            key="struct(source AS source)",
            size=count_words("text"),
            draw=draw,
        )
        self._sizes = materialize(self._docs.drop("row"))

        histogram = materialize(
            self._sizes.groupBy("key", "size").agg(
                *aliased_columns(n_words="sum(size)")
            )
        )
        sources = histogram.groupBy("key").agg(
            *aliased_columns(source_size="sum(n_words)")
        )
        sources = materialize(
            weights(with_columns(sources, source="key.source")).select(
                "key", "source_size", "weight"
            )
        )
        self._join = choose_join_strategy(sources)
        source_tilts = self._solve_tilts(
            histogram, self._with_targets(sources, total_share)
        )
        self._sources = materialize(
            source_tilts.join(self._cutoffs(source_tilts), "key", "left")
        )

    def report(self) -> DataFrame:
        """Return each input row's `size` in words, its source's size and target, and the words `taken` across all `copies`."""
        allocations = with_columns(
            self._with_copies(self._sizes), taken="size * copies"
        )
        return allocations.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "key.source",
            "rate",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row repeated once per sampled copy, with all columns unchanged."""
        return unnest_row(
            self._with_copies(self._docs).selectExpr(
                "row", "explode(array_repeat(0, copies))"
            )
        )

    def _with_targets(self, sources: DataFrame, total_share: float) -> DataFrame:
        """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
        capacity = f"{self._max_copies}D * source_size"
        words_per_weight = 0.0
        n_capped = -1
        while True:
            is_capped = f"{capacity} <= {literal(words_per_weight)} * weight"
            budget_aggs = aliased_columns(
                n_full=f"count_if({is_capped})",
                words_left=f"sum({float(total_share)}D * source_size - IF({is_capped}, {capacity}, 0))",
                weight_left=f"sum(IF({is_capped}, 0D, weight))",
            )
            totals = sources.agg(*budget_aggs).first()
            if totals.n_full <= n_capped or not totals.weight_left:
                return with_columns(
                    sources,
                    target=f"least({capacity}, {literal(words_per_weight)} * weight)",
                ).drop("weight")
            words_per_weight = totals.words_left / totals.weight_left
            n_capped = totals.n_full

    def _solve_tilts(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Find the root of the dual gradient (sampled words minus target) by Newton's method, for all sources at once.

        Sources share no documents, so the Hessian is diagonal, and one aggregation over the size histogram
        gives both it and the gradient. Steps use the logarithm of the word count, which is nearly linear in the
        tilt. A step that leaves the interval bracketing the root falls back to bisection.
        """
        state = with_columns(
            sources,
            tilt="0D",
            low="least(ln(try_divide(target, source_size)), 0D) - 1",
            high=literal(math.log(self._max_copies) + 1),
        )
        state_columns = state.columns
        curvature = (
            f"sum(IF(rate < {self._max_copies}, n_words * rate * {self._leverage}, 0))"
        )
        for _ in range(_MAX_NEWTON_STEPS):
            rates = with_columns(self._join(histogram, state, "key"), rate=self._rate)
            totals = with_columns(
                rates.groupBy(*state_columns).agg(
                    *aliased_columns(taken="sum(n_words * rate)", curvature=curvature)
                ),
                is_solved=f"abs(taken - target) <= {_TOLERANCE}D * target",
                low="IF(taken < target, tilt, low)",
                high="IF(taken > target, tilt, high)",
                newton="tilt - ln(try_divide(taken, target)) * try_divide(taken, curvature)",
            )
            # Round to single precision, because the low-order bits of the sums depend on task completion order.
            next_tilt = "double(float(IF(newton > low AND newton < high, newton, (low + high) / 2)))"
            state = materialize(
                with_columns(totals, tilt=f"IF(is_solved, tilt, {next_tilt})").select(
                    *state_columns, "is_solved"
                )
            )
            if not state.filter("NOT is_solved").count():
                break
        return state.select("key", "source_size", "target", "tilt")

    def _with_priority(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        """Add `rate` and the Pareto sampling `priority` (Rosen, 1997). Rows with lower values are rounded up first."""
        rates = with_columns(self._join(df, sources, "key"), rate=self._rate)
        return with_columns(
            rates, priority="ln(draw / (1 - draw)) - ln((rate % 1) / (1 - rate % 1))"
        )

    def _cutoffs(self, sources: DataFrame) -> DataFrame:
        """Return, per source, the priority `cutoff` for rounding up that gets closest to its target, and an `exception`.

        The exception is the priority of the document, if any, that reduces the error further when rounded the other way.
        """
        rates = self._with_priority(self._sizes, sources)
        gaps = rates.groupBy("key").agg(
            *aliased_columns(gap="max(target) - sum(floor(rate) * size)")
        )
        candidates = (
            rates.filter("priority IS NOT NULL")
            .groupBy("key", "priority")
            .agg(*aliased_columns(n_words="sum(size)"))
        )
        # The probability density of priorities is at most 1/4, so a span holds at most about sqrt(row count) rows.
        span = f"floor(priority * {1 + math.isqrt(self._sizes.count()) // 4})"
        candidates = with_running_total(
            candidates,
            ["key"],
            order="priority",
            span=span,
            amount="n_words",
            name="so_far",
        )
        candidates = materialize(
            with_columns(
                self._join(candidates, gaps, "key"), is_up="so_far - n_words / 2 <= gap"
            )
        )
        cutoff_aggs = aliased_columns(
            cutoff="max(IF(is_up, priority, NULL))",
            miss="max(gap) - sum(IF(is_up, n_words, 0))",
        )
        candidates = self._join(
            candidates, candidates.groupBy("key").agg(*cutoff_aggs), "key"
        )
        candidates = with_columns(
            candidates, otherwise="abs(miss + IF(is_up, n_words, -n_words))"
        )
        exception = (
            "min(IF(otherwise < abs(miss), struct(otherwise, priority), NULL)).priority"
        )
        return candidates.groupBy("key", "cutoff").agg(
            *aliased_columns(exception=exception)
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        rounds_up = "coalesce(priority <= cutoff, false) != coalesce(priority = exception, false)"
        return with_columns(
            self._with_priority(df, self._sources),
            copies=f"int(rate) + int({rounds_up})",
        )
