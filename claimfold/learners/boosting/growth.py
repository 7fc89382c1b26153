"""Build one tree per boosting round from the histograms computed by the scans.

All splits and leaf values in a round use the gradients after the previous round. Growing level by
level costs one scan per level, and on modest tables launching a scan costs more than running it.
Scans therefore also run upcoming rounds speculatively on the current gradients (lookahead, or
"rehearsal"), only to predict which nodes those rounds will request. When a round starts, it
recomputes the histograms of all predicted nodes in one scan and requests more only where its
splits differ. Lookahead never changes the resulting trees.
"""

import heapq
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from claimfold.learners.boosting.blocks import BAG_BITS, ModelKey, Node
from claimfold.learners.boosting.histograms import SplitCandidates, BestSplit
from claimfold.learners.boosting.settings import GAIN_DECIMALS, BoostingSettings, Totals
from claimfold.learners.boosting.trees import Branch, Path, Tree

GrowthSteps = Generator[Sequence[Node], np.ndarray, None]


@dataclass(eq=False, slots=True)
class DraftNode:
    """A node in a tree under construction. It stays open until its splits have been evaluated."""

    path: Path = ()
    totals: Totals | None = None
    is_open: bool = True
    is_smaller_sibling: bool = True
    choice: BestSplit | None = None
    children: Sequence["DraftNode"] = ()


class TreeBuilder:
    """Incrementally builds the tree for one boosting round."""

    def __init__(self, key: ModelKey, round_no: int, n_features: int) -> None:
        settings = self._settings = key.settings
        base_seed = [settings.seed, key.fold % 2**32]
        bag_no = round_no // settings.resample_every if settings.row_share < 1 else 0
        self.bag = (
            int(np.random.default_rng([*base_seed, 0, bag_no]).integers(2**BAG_BITS))
            | 1
        )
        feature_ranks = np.random.default_rng([*base_seed, 1, round_no]).permutation(
            n_features
        )
        self.sees_feature = feature_ranks < max(
            1, round(settings.column_share * n_features)
        )
        self.root = DraftNode()
        self._taken: set[DraftNode] = set()

    def record(
        self, node: DraftNode, totals: Totals, best_split: BestSplit | None
    ) -> None:
        """Close a node, recording its totals and, if the gain is sufficient, its best split."""
        settings = self._settings
        node.totals, node.is_open = totals, False
        if best_split is None or not settings.is_worth_splitting(best_split.gain):
            return
        below_max_depth = len(node.path) + 1 != settings.max_depth
        is_left_smaller = 2 * settings.size(best_split.left) <= settings.size(totals)
        node.choice = best_split
        node.children = [
            DraftNode(
                (*node.path, (best_split.split, is_left)),
                child_totals,
                is_open=below_max_depth and settings.can_hold(child_totals, n_leaves=2),
                is_smaller_sibling=is_left == is_left_smaller,
            )
            for is_left, child_totals in (
                (True, best_split.left),
                (False, totals.minus(best_split.left)),
            )
        ]

    def open_nodes(self) -> list[DraftNode]:
        """Grow the tree best-first using the known splits and return the nodes to evaluate next.

        A split found later may displace one that is currently selected. Once no nodes are open,
        the tree is identical to one built by evaluating a single node at a time.
        """
        self._taken = set()
        pending = []
        heap = []
        new_nodes = [self.root]
        tie_breaker = count()
        while len(self._taken) + 1 != self._settings.max_leaves:
            for node in new_nodes:
                if node.is_open:
                    pending.append(node)
                elif node.choice:
                    priority = -round(node.choice.gain * 10**GAIN_DECIMALS)
                    heapq.heappush(heap, (priority, next(tie_breaker), node))
            if not heap:
                break
            *_, best_node = heapq.heappop(heap)
            self._taken.add(best_node)
            new_nodes = best_node.children
        return pending

    def tree(self, node: DraftNode | None = None) -> Tree:
        """Return the finished tree."""
        node = node or self.root
        if node in self._taken:
            return Branch(
                node.choice.split, node.choice.gain, *map(self.tree, node.children)
            )
        return self._settings.leaf_value(node.totals)


class SplitSearch:
    """Grows a tree as far as the histograms computed so far allow."""

    def __init__(
        self,
        builder: TreeBuilder,
        candidates: SplitCandidates,
        settings: BoostingSettings,
    ) -> None:
        self.draft = builder
        self.counted: dict[Path, np.ndarray] = {}
        self._candidates = candidates
        self._settings = settings
        self._seen = np.flatnonzero(builder.sees_feature[candidates.features])
        self._examined: dict[Path, np.ndarray] = {}

    def advance(self) -> list[Path]:
        """Evaluate nodes whose histograms are available and return the paths to scan next."""
        while True:
            nodes = self.draft.open_nodes()
            ready = [node for node in nodes if self._is_known(node.path)]
            if not ready:
                return list(dict.fromkeys(map(_smaller_sibling_path, nodes)))
            histograms = [self._histogram(node.path) for node in ready]
            for node, scores in zip(
                ready, self._candidates.rate(histograms, self._settings)
            ):
                self.draft.record(
                    node, scores.totals, self._candidates.best(scores, self._seen)
                )

    def _is_known(self, path: Path) -> bool:
        return (
            path in self.counted or bool(path) and _sibling_path(path) in self.counted
        )

    def _histogram(self, path: Path) -> np.ndarray:
        """Return a node's histogram, as parent minus sibling if only the sibling was scanned."""
        if path in self.counted:
            self._examined[path] = self.counted[path]
        else:
            self._examined[path] = (
                self._examined[path[:-1]] - self.counted[_sibling_path(path)]
            )
        return self._examined[path]


class TreeGrower:
    """Grows one model using a generator that yields nodes to scan and receives their histograms.

    A round that needs fewer than ``min_steps`` steps is padded with empty requests.
    """

    def __init__(
        self,
        key: ModelKey,
        candidates: SplitCandidates,
        n_lookahead: int,
        min_steps: int = 0,
    ) -> None:
        self.trees: list[Tree] = []
        self._key = key
        self._candidates = candidates
        self._n_rehearsed = n_lookahead
        self._min_steps = min_steps
        self._rehearsals: dict[int, SplitSearch] = {}

    def grow_to(self, n_trees: int) -> GrowthSteps:
        """Add trees until there are ``n_trees``."""
        for round_no in range(len(self.trees), n_trees):
            search, lookahead = self._search(round_no), self._rehearsals.pop(
                round_no, None
            )
            paths = (
                [*lookahead.counted, *lookahead.advance()]
                if lookahead
                else search.advance()
            )
            n_steps = 0
            while paths:
                requests = [(search, path) for path in paths] + list(
                    self._rehearse_after(round_no)
                )
                histograms = yield [
                    (requester.draft.bag, path) for requester, path in requests
                ]
                for (requester, path), histogram in zip(requests, histograms):
                    requester.counted[path] = histogram
                paths, n_steps = search.advance(), n_steps + 1
            self.trees.append(search.draft.tree())
            for _ in range(n_steps, self._min_steps):
                yield []

    def _rehearse_after(self, round_no: int) -> Iterator[tuple[SplitSearch, Path]]:
        for future_round in range(round_no + 1, self._key.settings.rounds)[
            : self._n_rehearsed
        ]:
            if future_round not in self._rehearsals:
                self._rehearsals[future_round] = self._search(future_round)
            lookahead = self._rehearsals[future_round]
            yield from ((lookahead, path) for path in lookahead.advance())

    def _search(self, round_no: int) -> SplitSearch:
        builder = TreeBuilder(self._key, round_no, self._candidates.n_features)
        return SplitSearch(builder, self._candidates, self._key.settings)


def _smaller_sibling_path(node: DraftNode) -> Path:
    return node.path if node.is_smaller_sibling else _sibling_path(node.path)


def _sibling_path(path: Path) -> Path:
    split, is_left = path[-1]
    return (*path[:-1], (split, not is_left))
