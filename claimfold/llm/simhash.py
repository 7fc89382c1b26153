"""SimHash fingerprints and multi-index block keys for sliding windows, using Spark built-ins.

Bit ``b`` of a fingerprint is the majority vote of bit ``b`` over the window's feature hashes
(Charikar, 2002). All 64 bits are computed in parallel by a tree of bitwise full adders, which
Spark compiles into a few hundred machine instructions per window.

Two fingerprints within Hamming distance ``r`` differ by at most ``r // 4`` bits in one of their
four blocks (Norouzi et al., 2012). Indexing every block with all of those bit flips therefore
lets an equi-join find every fingerprint within the radius.
"""

from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 63 votes, the most significant bit of the sum is the majority vote.
MAX_WINDOW = 63
N_BLOCKS = 4

_BLOCK_BITS = 64 // N_BLOCKS

# Whole-stage codegen would fuse the adder tree into one method, too large for the JVM to compile.
# A no-op coalesce starts a new codegen stage without moving any data.
_LEVELS_IN_NEW_METHODS = 0, 2
_ALL_PARTITIONS = 2**31 - 1


def with_fingerprint(windows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and the ``fingerprint`` of the ``size`` features beginning at ``start``.

    ``features`` is an array of hashes. ``size`` must be odd and at most 63.
    """
    aliases = (f"bits_{i}" for i in count())
    by_weight = [[next(aliases) for _ in range(MAX_WINDOW)]]
    # Pad short windows with alternating all-ones and all-zeros votes, which cancel out.
    votes = (
        f"coalesce(get(own, {i}), -{i % 2}L) {name}"
        for i, name in enumerate(by_weight[0])
    )
    window_features = F.slice("features", F.col("start") + 1, F.col("size")).alias(
        "own"
    )
    df = windows.select(*keep_cols, window_features).selectExpr(*keep_cols, *votes)
    for level in count():
        if all(len(addends) <= 1 for addends in by_weight):
            return df.select(*keep_cols, F.col(by_weight[-1][0]).alias("fingerprint"))
        if level in _LEVELS_IN_NEW_METHODS:
            df = df.coalesce(_ALL_PARTITIONS)
        exprs = []
        reduced = [[] for _ in range(MAX_WINDOW.bit_length())]
        for weight, addends in enumerate(by_weight):
            while len(addends) >= 3:
                a, b, c, *addends = addends
                sum_col, carry_col = next(aliases), next(aliases)
                exprs += [f"{a} ^ {b} ^ {c} AS {sum_col}"]
                exprs += [f"({a} & {b}) | ({c} & ({a} | {b})) AS {carry_col}"]
                reduced[weight].append(sum_col)
                reduced[weight + 1].append(carry_col)
            exprs += addends
            reduced[weight] += addends
        df, by_weight = df.selectExpr(*keep_cols, *exprs), reduced


def block_keys(fingerprint: Column, window_size: Column) -> Column:
    """Return a fingerprint's blocks, each tagged with its block index and the window size."""
    blocks = (
        F.shiftrightunsigned(fingerprint, block_idx * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        + F.shiftleft(window_size * N_BLOCKS + block_idx, _BLOCK_BITS)
        for block_idx in range(N_BLOCKS)
    )
    return F.array(*blocks)


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to each indexed block to cover Hamming distance ``radius``."""
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
