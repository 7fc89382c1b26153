"""Packed bin storage, histogram aggregation and histogram-based split finding."""

from collections.abc import Mapping, Sequence
from functools import cache, cached_property, partial
from math import prod
from typing import NamedTuple

import numpy as np

from claimfold.learners.binning import FeatureBins
from claimfold.learners.boosting.settings import GAIN_DECIMALS, BoostingSettings, Totals
from claimfold.learners.boosting.trees import Router, Split

_CODES_PER_BYTE = 256
# A table lookup for one byte costs about as much as this many comparisons.
_COMPARISONS_PER_LOOKUP = 12


class SourceFeature(NamedTuple):
    """The source of a derived feature, with a lookup table from source bins to derived bins."""

    feature: int
    table: np.ndarray


class HistogramAccumulator(NamedTuple):
    """Running sums for a batch of nodes, with one (node, code) table per feature bundle.

    Each gradient and hessian pair is stored as a complex number, so both are added in one step.
    """

    pairs: list[np.ndarray]
    counts: list[np.ndarray]

    def add(
        self, codes: np.ndarray, node_sizes: Sequence[int], grad_pairs: np.ndarray
    ) -> None:
        """Accumulate rows and their gradient/hessian pairs. Rows must be ordered by node."""
        n_cells = max(table.size for table in self.pairs)
        node_indices = np.arange(
            len(node_sizes), dtype=np.min_scalar_type(n_cells)
        ).repeat(node_sizes)
        flat_indices = np.empty(len(codes), np.intp)
        count_indices = flat_indices[: sum(node_sizes[: len(self.counts[0])])]
        for column, sums, counts in zip(codes.T, self.pairs, self.counts):
            flat_indices[:] = (
                node_indices * sums.shape[1] + column if len(sums) > 1 else column
            )
            np.add.at(sums.ravel(), flat_indices, grad_pairs)
            counts += np.bincount(count_indices, minlength=counts.size).reshape(
                counts.shape
            )


class BinLayout:
    """Storage layout for the binned features of one fold.

    Low-cardinality features are bundled into one code, such as eight flags in a byte. This shrinks
    the cached rows, and one aggregation per bundle covers all of its features. A histogram has
    three rows (gradients, hessians, row counts) and a column for every bin of every feature.
    Derived features, the keys of ``sources``, are not stored.
    """

    def __init__(
        self,
        bins: Sequence[FeatureBins],
        sources: Mapping[int, SourceFeature] | None = None,
    ) -> None:
        self.bins, self.sources = bins, sources or {}
        self._bundles: list[list[int]] = []
        stored_features = (
            feature for feature in range(len(bins)) if feature not in self.sources
        )
        # Every bundle costs the same to aggregate, so pack first-fit decreasing to need fewer.
        for feature in sorted(stored_features, key=lambda feature: -bins[feature].size):
            max_codes = _CODES_PER_BYTE // bins[feature].size
            if bundle := next(
                (b for b in self._bundles if prod(self._shape(b)) <= max_codes), None
            ):
                bundle.append(feature)
            else:
                self._bundles.append([feature])
        self._n_codes = [prod(self._shape(bundle)) for bundle in self._bundles]
        self._code_type = np.min_scalar_type(max(self._n_codes) - 1)

    def pack(self, matrix: np.ndarray) -> np.ndarray:
        """Bin a matrix of shape (rows, features) and return the packed codes as bytes."""
        return self.pack_bins(
            [bins.assign(values) for bins, values in zip(self.bins, matrix.T)]
        )

    def pack_bins(self, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature bin indices and return the codes as bytes."""
        codes = np.zeros((len(self._bundles), len(bin_indices[0])), self._code_type)
        for feature, (bundle_index, stride) in self._places.items():
            if self.bins[feature].size > 1:
                codes[bundle_index] += (
                    bin_indices[feature].astype(self._code_type) * stride
                )
        return codes.T.copy().view(np.uint8)

    def unpack(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each row of bytes into its leading codes and the remaining bytes."""
        code_bytes, rest = np.hsplit(
            packed, [len(self._bundles) * self._code_type.itemsize]
        )
        return np.asfortranarray(code_bytes.copy().view(self._code_type)), rest

    def bin_numbers(self, codes: np.ndarray, feature: int) -> np.ndarray:
        """Decode a feature's bin indices from the packed codes."""
        if source := self.sources.get(feature):
            return source.table.take(self.bin_numbers(codes, source.feature))
        (bundle_index, stride), n_bins = self._places[feature], self.bins[feature].size
        if n_bins == 1:
            return np.zeros(len(codes), np.uint8)
        quotient = (
            codes[:, bundle_index] // stride if stride > 1 else codes[:, bundle_index]
        )
        if stride * n_bins == self._n_codes[bundle_index]:
            return quotient
        # Floor division on NumPy arrays is many times faster than modulo.
        return quotient - quotient // n_bins * n_bins

    def column(self, codes: np.ndarray, feature: int) -> np.ndarray:
        """Decode a feature to its bins' lower bounds, which split just like the original values."""
        values = np.append(self.bins[feature].lower_bounds, np.nan)
        return values.take(self.bin_numbers(codes, feature))

    def histograms(
        self,
        codes: np.ndarray,
        node_masks: Sequence[np.ndarray],
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Return one histogram per node, given each node's row mask."""
        rows_by_node = [np.flatnonzero(mask) for mask in node_masks]
        rows = np.concatenate(rows_by_node)
        acc = self.empty_sums(len(node_masks))
        acc.add(
            codes[rows],
            list(map(len, rows_by_node)),
            gradients[rows] + 1j * hessians[rows],
        )
        return self.by_bin(acc)

    def empty_sums(
        self, n_nodes: int, n_counted: int | None = None
    ) -> HistogramAccumulator:
        """Return a zeroed accumulator for ``n_nodes`` nodes.

        Row counts are tracked for the first ``n_counted`` nodes, or for all nodes by default.
        """
        n_counted = n_nodes if n_counted is None else n_counted
        return HistogramAccumulator(
            [np.zeros((n_nodes, n_codes), complex) for n_codes in self._n_codes],
            [np.zeros((n_counted, n_codes)) for n_codes in self._n_codes],
        )

    def by_bin(self, acc: HistogramAccumulator) -> np.ndarray:
        """Convert per-code sums into one histogram per node. Untracked row counts are zero."""
        n_nodes = len(acc.pairs[0])
        n_counted = len(acc.counts[0])
        code_sums = (
            np.concatenate([pairs.real, pairs.imag, counts])
            for pairs, counts in zip(*acc)
        )
        bin_sums = [
            sums if matrix is None else sums @ matrix
            for sums, matrix in zip(code_sums, self._spreads)
        ]
        ordered_sums = np.zeros((3 * n_nodes, len(self._bin_order)))
        ordered_sums[: 2 * n_nodes + n_counted] = np.hstack(bin_sums).take(
            self._bin_order, axis=1
        )
        return np.ascontiguousarray(ordered_sums.reshape(3, n_nodes, -1).swapaxes(0, 1))

    def _shape(self, bundle: Sequence[int]) -> list[int]:
        return [self.bins[feature].size for feature in bundle]

    def _digits(self, bundle: Sequence[int]) -> dict[int, np.ndarray]:
        """Return a code-to-bin lookup table for each feature in, or derived from, a bundle."""
        shape = self._shape(bundle)
        lookups = dict(zip(bundle, np.unravel_index(np.arange(prod(shape)), shape)))
        return lookups | {
            feature: table.take(lookups[source])
            for feature, (source, table) in self.sources.items()
            if source in lookups
        }

    @cached_property
    def _places(self) -> dict[int, tuple[int, int]]:
        """The bundle index and stride of each stored feature."""
        return {
            feature: (bundle_index, prod(self._shape(bundle[position + 1 :])))
            for bundle_index, bundle in enumerate(self._bundles)
            for position, feature in enumerate(bundle)
        }

    @cached_property
    def _bin_order(self) -> np.ndarray:
        """The permutation that sorts bins from bundle order into feature order."""
        features = [
            feature for bundle in self._bundles for feature in self._digits(bundle)
        ]
        return np.repeat(features, self._shape(features)).argsort(stable=True)

    @cached_property
    def _spreads(self) -> list[np.ndarray | None]:
        """Each bundle's indicator matrix from codes to bins, or None if it covers one feature."""
        return [
            (
                np.hstack(
                    [
                        np.eye(self.bins[feature].size)[table]
                        for feature, table in lookups.items()
                    ]
                )
                if len(lookups) > 1
                else None
            )
            for lookups in map(self._digits, self._bundles)
        ]


class BinRouter(Router):
    """Routes packed rows by bin index, without decoding them to feature values."""

    def __init__(self, layout: BinLayout, codes: np.ndarray) -> None:
        super().__init__(len(codes), cache(partial(layout.bin_numbers, codes)))
        self._bins = layout.bins
        self._sources = layout.sources

    def _compare(self, split: Split) -> np.ndarray:
        if split.feature not in self._sources:
            return self._is_left(split, self._column(split.feature))
        source, table = self._sources[split.feature]
        bin_indices = self._column(source)
        bin_is_left = self._is_left(split, table)
        boundaries = np.flatnonzero(bin_is_left[1:] != bin_is_left[:-1]).tolist()
        if len(boundaries) > _COMPARISONS_PER_LOOKUP:
            return bin_is_left.take(bin_indices)
        left_mask = np.full(len(bin_indices), bin_is_left[0])
        for boundary in boundaries:
            left_mask ^= bin_indices > boundary
        return left_mask

    def _is_left(self, split: Split, bin_indices: np.ndarray) -> np.ndarray:
        lower_bounds, _ = self._bins[split.feature]
        left_mask = bin_indices < int(lower_bounds.searchsorted(split.threshold))
        return (
            left_mask | (bin_indices == len(lower_bounds))
            if split.missing_left
            else left_mask
        )


class SplitScores(NamedTuple):
    """A node's totals, plus each split's gain (``-inf`` if invalid) and left-child sums."""

    totals: Totals
    gains: np.ndarray
    lefts: np.ndarray


class BestSplit(NamedTuple):
    """The best split of a node, with its gain and left-child totals."""

    split: Split
    gain: float
    left: Totals


class SplitCandidates:
    """All candidate splits, ordered by feature, threshold and missing direction (right first)."""

    def __init__(self, bins: Sequence[FeatureBins]) -> None:
        self.n_features = len(bins)
        self.splits: list[Split] = []
        self._first_size = bins[0].size
        ranges, offset = [], 0
        for feature, (lower_bounds, has_missing) in enumerate(bins):
            n_value_bins = len(lower_bounds)
            missing_sides = (False, True) if has_missing else (False,)
            candidates = [
                (n, lower_bounds[n], side)
                for n in range(1, n_value_bins)
                for side in missing_sides
            ]
            if has_missing and n_value_bins:
                candidates.append((n_value_bins, np.inf, False))
            for n_left, threshold, missing_left in candidates:
                self.splits.append(Split(feature, float(threshold), missing_left))
                ranges.append(
                    (
                        offset,
                        offset + n_left,
                        offset + n_value_bins if missing_left else -1,
                    )
                )
            offset += n_value_bins + has_missing
        self.features = np.array([split.feature for split in self.splits], int)
        self._starts, self._ends, self._missing = (
            np.array(ranges, int).reshape(-1, 3).T.copy()
        )

    def rate(
        self, histograms: Sequence[np.ndarray], settings: BoostingSettings
    ) -> list[SplitScores]:
        """Score every candidate split for each node histogram."""
        # A leading zero column starts the prefix sums and is also the "no missing bin" placeholder.
        sums = np.pad(np.stack(histograms, axis=1), [(0, 0), (0, 0), (1, 0)])
        prefix_sums = sums.cumsum(axis=2)
        left_sums = prefix_sums.take(self._ends, axis=2) - prefix_sums.take(
            self._starts, axis=2
        )
        left_sums += sums.take(self._missing + 1, axis=2)
        node_sums = prefix_sums[:, :, self._first_size]
        left = Totals(*left_sums)
        parent = Totals(*node_sums[:, :, None])
        right = parent.minus(left)
        gains = settings.score(left) + settings.score(right) - settings.score(parent)
        gains[~(settings.can_hold(left) & settings.can_hold(right))] = -np.inf
        return [
            SplitScores(Totals(*totals), gains[node], left_sums[:, node])
            for node, totals in enumerate(node_sums.T.tolist())
        ]

    def best(self, scores: SplitScores, split_indices: np.ndarray) -> BestSplit | None:
        """Return the highest-gain split among ``split_indices``, taking the first on ties."""
        if not split_indices.size:
            return None
        best_index = split_indices[
            scores.gains.take(split_indices).round(GAIN_DECIMALS).argmax()
        ]
        left = Totals(*scores.lefts[:, best_index].tolist())
        return BestSplit(self.splits[best_index], float(scores.gains[best_index]), left)
