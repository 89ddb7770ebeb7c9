"""Fuzzy-match names within a Levenshtein distance of two, using blocking keys to avoid all-pairs comparison."""

from itertools import combinations, product

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, union_all, with_columns
from mapstrata.functions.sql import struct_of
from mapstrata.operators.joins import prevent_broadcast

MAX_EDITS = 2
_N_SEGMENTS = 7


def fuzzy_match_names(
    queries: DataFrame, reference: DataFrame, group_key: str
) -> DataFrame:
    """For each distinct query `name`, return the `id` and `edits` of the closest reference name in its group.

    Matches are limited to two edits, and ties are broken by the smallest id. Exact matches use a plain equi-join. For
    the rest, each reference name is split into segments: two edits affect at most two segments, so the others must
    appear in the query name, shifted by at most two characters. Joining on those remaining segments as a blocking key
    finds every match with few false positives.
    """
    reference = reference.groupBy(group_key, "name").agg(*aliased_columns(id="min(id)"))
    exact_lookup = queries.select(group_key, "name").join(
        reference, [group_key, "name"], "left"
    )
    length_deltas = [
        pair
        for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
        if sum(map(abs, pair)) <= MAX_EDITS
    ]
    query_keys = _build_blocking_keys(
        exact_lookup.filter("id IS NULL").drop("id"), length_deltas
    )
    reference_keys = _build_blocking_keys(reference, [(0, 0)]).withColumnRenamed(
        "name", "known_name"
    )
    candidates = query_keys.join(
        prevent_broadcast(reference_keys), ["remainder", group_key]
    )
    matches = with_columns(
        candidates, edits=f"levenshtein(name, known_name, {MAX_EDITS})"
    ).filter("edits >= 0")
    best_matches = (
        matches.groupBy(group_key, "name")
        .agg(*aliased_columns(best="min(struct(edits, id))"))
        .select(group_key, "name", "best.*")
    )
    return union_all(
        [with_columns(exact_lookup.filter("id IS NOT NULL"), edits="0"), best_matches]
    )


def _build_blocking_keys(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each name with segments `i` and `j` removed, assuming edits changed their lengths by `di` and `dj`."""
    segment_pairs = ", ".join(
        struct_of(i=str(i), j=str(j)) for i, j in combinations(range(_N_SEGMENTS), 2)
    )
    delta_pairs = ", ".join(
        struct_of(di=str(di), dj=str(dj)) for di, dj in length_deltas
    )
    variants = names.selectExpr(
        "*", f"inline(array({delta_pairs}))", f"inline(array({segment_pairs}))"
    )
    variants = with_columns(variants, n="length(name) - di - dj")

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * n DIV {_N_SEGMENTS})"

    prefix = f"left(name, {segment_start('i')})"
    middle = f"substring(name, {segment_start('i + 1')} + di + 1, {segment_start('j')} - {segment_start('i + 1')})"
    suffix = f"right(name, n - {segment_start('j + 1')})"
    return variants.selectExpr(
        *names.columns, f"xxhash64(n, i, j, {prefix}, {middle}, {suffix}) AS remainder"
    )
