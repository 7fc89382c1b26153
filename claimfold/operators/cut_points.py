"""Exact cut points (order statistics) of integer values, computed without sorting the rows.

Each scan builds a histogram of about a thousand buckets and keeps only the bucket containing a
target rank. A trillion uniformly distributed values need four scans, and only counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_BUCKET_BITS = 10

RanksByStratum = Mapping[int, Sequence[int]]


class _Search(NamedTuple):
    """Search state for the ``rank``-th smallest of the ``n_rows`` values in ``[low, high]``."""

    stratum: int
    rank: int
    n_rows: int
    low: int
    high: int

    @property
    def answer(self) -> int | None:
        if self.low == self.high or self.rank == self.n_rows:
            return self.high
        return self.low if self.rank == 1 else None

    @property
    def shift(self) -> int:
        """Number of low bits to drop from a value to get its bucket."""
        if self.n_rows <= 2**_BUCKET_BITS:
            return 0
        return max((self.high - self.low).bit_length() - _BUCKET_BITS, 0)

    def narrowed(self, buckets: Sequence[Row]) -> "_Search":
        rank = self.rank
        for bucket in sorted(buckets, key=lambda row: row.low):
            if rank <= bucket.n_rows:
                return _Search(
                    self.stratum, rank, bucket.n_rows, bucket.low, bucket.high
                )
            rank -= bucket.n_rows
        raise RuntimeError(
            "The table changed while its cut points were being searched."
        )


def find_values_at_ranks(
    values: DataFrame, choose_ranks: Callable[[dict[int, int]], RanksByStratum]
) -> dict[int, list[int | None]]:
    """Return, per stratum, the values at the chosen ascending ranks.

    ``values`` has the integer columns ``stratum`` (low cardinality) and ``value``.
    ``choose_ranks`` maps the row counts per stratum to 1-based target ranks. Rank 0 precedes
    the first row and returns None.
    """
    strata = {row.stratum: row for row in _collect_summaries(values, "stratum")}
    ranks = choose_ranks({stratum: row.n_rows for stratum, row in strata.items()})
    searches = {
        (stratum, rank): _Search(stratum, rank, row.n_rows, row.low, row.high)
        for stratum, row in strata.items()
        for rank in ranks[stratum]
        if rank > 0
    }
    while pending := [key for key, search in searches.items() if search.answer is None]:
        searches.update(
            zip(pending, _narrow_searches(values, [searches[key] for key in pending]))
        )
    return {
        stratum: [
            searches[stratum, rank].answer if rank else None for rank in ranks[stratum]
        ]
        for stratum in strata
    }


def _narrow_searches(values: DataFrame, searches: Sequence[_Search]) -> list[_Search]:
    """Narrow the range of every search in a single scan."""
    ranges = defaultdict(list)
    for index, search in enumerate(searches):
        bounds = (
            f"{search.low}L AS low, {search.high}L AS high, {search.shift} AS shift"
        )
        ranges[search.stratum].append(f"struct({index} AS search, {bounds})")
    entries = ", ".join(
        f"{stratum}, array({', '.join(structs)})" for stratum, structs in ranges.items()
    )
    candidates = (
        values.selectExpr(
            "value", f"inline_outer(try_element_at(map({entries}), stratum))"
        )
        .filter("value BETWEEN low AND high")
        .selectExpr("search", "shiftright(value, shift) AS bucket", "value")
    )
    buckets = defaultdict(list)
    for row in _collect_summaries(candidates, "search", "bucket"):
        buckets[row.search].append(row)
    return [search.narrowed(buckets[index]) for index, search in enumerate(searches)]


def _collect_summaries(values: DataFrame, *by: str) -> list[Row]:
    agg_exprs = ("count(*) AS n_rows", "min(value) AS low", "max(value) AS high")
    return values.groupBy(*by).agg(*map(F.expr, agg_exprs)).collect()
