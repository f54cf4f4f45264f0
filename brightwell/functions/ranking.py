"""Rendering ranked items as one text value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_ranked_list(rank: Column, item: Column, separator: str = ",") -> Column:
    """Aggregate: the items of a group in rank order joined by ``separator``.

    Use inside ``groupBy(...).agg``. The group should already be cut to its
    top entries, so the gathered array stays small.
    """
    ranked = F.array_sort(F.collect_list(F.struct(rank.alias("r"), item.alias("i"))))
    return F.array_join(F.transform(ranked, lambda x: x["i"]), separator)
