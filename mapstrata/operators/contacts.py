"""Count the other nodes that share a location with each node, avoiding a pairwise explosion on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, union_all
from mapstrata.operators.joins import look_up


def count_contacts(
    memberships: DataFrame, keys: Sequence[str], crowd_size: int = 16
) -> DataFrame:
    """Return each `node`'s exact distinct contact count, `n_contacts`, from the distinct rows of `shared_places`.

    Node pairs are only generated for keys with at most `crowd_size` members. Contacts on larger (hot) keys are counted
    once per set of hot keys instead, since nodes with the same hot keys reach the same nodes through them.
    """
    hot_keys = memberships.filter(f"n_members > {crowd_size}").groupBy("node")
    hot_keys = hot_keys.agg(
        *aliased_columns(crowds=f"sort_array(collect_list(struct({', '.join(keys)})))")
    )
    key_sets = (
        hot_keys.groupBy("crowds")
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("*", "explode(crowds) AS crowd")
    )
    overlaps = key_sets.select("crowds", "crowd").join(
        key_sets.selectExpr("crowds AS others", "n", "crowd"), "crowd"
    )
    counts_by_set = (
        overlaps.select("crowds", "others", "n")
        .distinct()
        .groupBy("crowds")
        .agg(*aliased_columns(n="sum(n) - 1"))
    )
    hot_key_contacts = look_up(hot_keys, counts_by_set, "crowds").select("node", "n")

    small_groups = memberships.filter(f"n_members <= {crowd_size}").join(
        hot_keys, "node", "left"
    )
    members = small_groups.groupBy(*keys).agg(
        *aliased_columns(members="collect_list(struct(node, crowds))")
    )
    pairs = members.selectExpr(
        "explode(members) AS one", "explode(members) AS other"
    ).filter(
        "one.node != other.node AND NOT coalesce(arrays_overlap(one.crowds, other.crowds), false)"
    )
    pairwise_contacts = (
        pairs.selectExpr("one.node", "other.node AS other")
        .distinct()
        .selectExpr("node", "1L AS n")
    )
    return (
        union_all([hot_key_contacts, pairwise_contacts])
        .groupBy("node")
        .agg(*aliased_columns(n_contacts="sum(n)"))
    )
