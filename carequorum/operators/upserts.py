"""Upserts of small change sets into large tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from carequorum.operators.joins import split_by_lookup
from carequorum.sources.storage import materialize


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes`` into ``target``, using ``resolve`` to choose among old and new rows per key.

    Unchanged rows are not shuffled as long as the set of changed keys is small enough to broadcast.
    """
    changed_keys = materialize(changes.select(*keys).distinct())
    matched, unmatched = split_by_lookup(target, changed_keys, keys)
    return unmatched.unionByName(resolve(matched.unionByName(changes)))
