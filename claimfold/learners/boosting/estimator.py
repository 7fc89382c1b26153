"""Train boosted trees for all folds and settings in shared scans, with optional early stopping."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfold.functions.columns import require_columns, select_columns
from claimfold.learners.binning import count_values, feature_vector, fit_bins
from claimfold.learners.boosting.blocks import BlockScanner, ModelKey, Node, row_hash
from claimfold.learners.boosting.derived import find_source_features
from claimfold.learners.boosting.exact import ExactTrainer, fits_in_histogram
from claimfold.learners.boosting.growth import TreeGrower
from claimfold.learners.boosting.histograms import SplitCandidates, BinLayout
from claimfold.learners.boosting.levels import (
    LevelBlock,
    fit_level_bins,
    build_level_blocks,
    map_reduce_blocks,
)
from claimfold.learners.boosting.model import BoostedTrees
from claimfold.learners.boosting.settings import BoostingSettings
from claimfold.learners.boosting.trees import Tree, add_leaf_offset
from claimfold.learners.boosting.validation import LossValidation, IncrementalValidator
from claimfold.operators.metrics import LOG_LOSS, Metric
from claimfold.operators.splits import expand_fold_roles, filter_by_role
from claimfold.schema import FIT, FOLD, KEY, LABEL, ROLE, VALID
from claimfold.session import ship_package
from claimfold.stages import Estimator
from claimfold.storage import materialize

# Validate in batches of this many rounds, or a fraction of the completed rounds if that is larger.
_MIN_ROUNDS_PER_CHECK = 24
_CHECKED_SHARE = 1 / 8
# Log loss checks have little overhead, so run them more often to waste fewer rounds past the stop.
_LOSS_CHECKED_SHARE = 1 / 32
# Lookahead roughly doubles the aggregation per tree but halves its scans, which suits short tasks.
_REHEARSED_ROUNDS = 2
_MAX_REHEARSING_TASK_ROWS = 100_000
# Trees with no depth limit need so many scans that one lookahead round helps in much longer tasks.
_MAX_DEEP_REHEARSING_TASK_ROWS = 2_000_000
# At this task size and above, aggregating a root node takes longer than launching a scan.
_MIN_LOCKSTEP_TASK_ROWS = 200_000
# Below this row count, detecting derived features costs more than aggregating them.
_MIN_ROWS_TO_DERIVE = 100_000
_LEAST_CLAIM_RATE = 1e-12
# Sentinels for a null fold (outside the valid fold range) and for a label other than 0 or 1.
_NO_FOLD = 2**31
_NO_LABEL = 2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` rounds without a strictly better validation score.

    The model keeps the trees up to its first best round. An undefined score counts as 0.
    """

    metric: Metric = LOG_LOSS
    patience: int = 5

    def judge(self, scores: Sequence[float]) -> tuple[int, int | None]:
        """Return the best round and the round that triggers early stopping, if any."""
        sign = 1 if self.metric.higher_is_better else -1
        best_round = 1
        for round_no, score in enumerate(scores, 1):
            if sign * score > sign * scores[best_round - 1]:
                best_round = round_no
            elif round_no >= best_round + self.patience:
                return best_round, round_no
        return best_round, None


@dataclass(eq=False)
class Booster(Estimator):
    """Fits boosted trees on numeric ``features``.

    Attributes:
        stopping: If set, train on rows whose ``split_role`` is fit and use rows whose role is
            valid for early stopping. Otherwise train on all rows.
        sentinel: A value to treat as missing, like null. Each split learns a default direction
            for missing values.
        per_fold: Fit a separate model for each value of the ``fold`` column, using shared scans.
        key: The column that identifies a row for row sampling.
    """

    features: Sequence[str]
    settings: BoostingSettings = BoostingSettings()
    stopping: EarlyStopping | None = None
    sentinel: int | None = None
    per_fold: bool = False
    key: str = KEY
    label: str = LABEL

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        return fit_together(self, dataset, [self.settings])[0]


class Trainer(Protocol):
    """Grows trees for multiple models. The trees exclude the base margin (initial log odds)."""

    def grow(
        self, n_trees: Mapping[ModelKey, int]
    ) -> Mapping[ModelKey, Sequence[Tree]]:
        """Grow each requested model to the given number of trees and return its trees."""


class HistogramTrainer:
    """Trains models from histograms, sharing each scan of the binned rows across all models."""

    def __init__(
        self,
        scanner: BlockScanner,
        growers: Mapping[ModelKey, TreeGrower],
        base_margins: Mapping[ModelKey, float],
    ) -> None:
        self._scanner = scanner
        self._growers = growers
        self._base_margins = base_margins
        self._history_numbers: dict[tuple, int] = {}
        self._histories: dict[ModelKey, list[int]] = defaultdict(list)

    def grow(
        self, n_trees: Mapping[ModelKey, int]
    ) -> Mapping[ModelKey, Sequence[Tree]]:
        """Grow each requested model to the given number of trees and return its trees."""
        generators = {
            key: self._growers[key].grow_to(count) for key, count in n_trees.items()
        }
        responses, n_scans = dict.fromkeys(generators), 0
        while True:
            requests = {}
            for key, response in responses.items():
                with suppress(StopIteration):
                    requests[key] = generators[key].send(response)
            if not requests:
                logger.info("Grew %d models in %d scans.", len(generators), n_scans)
                return {key: self._growers[key].trees for key in n_trees}
            responses = dict.fromkeys(requests)
            if pending := {key: nodes for key, nodes in requests.items() if nodes}:
                responses = responses | self._scan(pending)
                n_scans = n_scans + 1

    def _scan(
        self, requests: Mapping[ModelKey, Sequence[Node]]
    ) -> dict[ModelKey, np.ndarray]:
        """Compute the requested histograms, grouping models whose sums must be identical.

        Adjacent settings in a parameter grid grow the same trees until a limit makes them diverge.
        """
        equivalent_keys = defaultdict(list)
        for key in requests:
            equivalent_keys[
                key.fold, key.settings.of_sums, self._history_number(key)
            ].append(key)
        groups = {keys[0]: keys for keys in equivalent_keys.values()}
        histograms = self._scanner.scan(
            {
                leader: [node for key in keys for node in requests[key]]
                for leader, keys in groups.items()
            },
            {leader: self._all_trees(leader) for leader in groups},
        )
        responses = {}
        for leader, keys in groups.items():
            end_offsets = np.cumsum([len(requests[key]) for key in keys])
            responses.update(zip(keys, np.split(histograms[leader], end_offsets)))
        return responses

    def _all_trees(self, key: ModelKey) -> list[Tree]:
        return [self._base_margins[key], *self._growers[key].trees]

    def _history_number(self, key: ModelKey) -> int:
        """Return an ID that models share if and only if all their trees are equal."""
        history = self._histories[key]
        history_ids = self._history_numbers
        for tree in self._all_trees(key)[len(history) :]:
            history.append(
                history_ids.setdefault((*history[-1:], tree), len(history_ids))
            )
        return history[-1]


def fit_together(
    booster: Booster,
    dataset: DataFrame,
    settings_grid: Sequence[BoostingSettings],
    n_folds: int | None = None,
) -> list[BoostedTrees]:
    """Fit ``booster`` once for each entry in ``settings_grid``, using shared scans.

    If ``n_folds`` is set, each fold gets an out-of-fold model trained on the remaining folds.
    """
    role_cols = [ROLE] if booster.stopping else []
    required_cols = [
        *booster.features,
        booster.key,
        booster.label,
        *role_cols,
        *[FOLD] * booster.per_fold,
    ]
    require_columns(dataset, required_cols, "the booster")
    ship_package(dataset.sparkSession)
    if not booster.per_fold:
        dataset = dataset.withColumn(FOLD, F.lit(0))
    label = F.col(booster.label)
    train_df = (filter_by_role(dataset, FIT) if booster.stopping else dataset).select(
        F.coalesce(F.col(FOLD).cast("int"), F.lit(_NO_FOLD)).alias(FOLD),
        row_hash(booster.key),
        F.when(label == 1, 1).when(label == 0, 0).otherwise(_NO_LABEL).alias(LABEL),
        feature_vector(booster.features, booster.sentinel),
    )
    n_features = len(booster.features)
    levels = build_level_blocks(train_df, n_features, n_folds)
    if n_folds:
        train_df = filter_by_role(expand_fold_roles(train_df, n_folds), FIT)
    fold_counts = _count_by_fold(levels)
    base_margins = {
        ModelKey(fold, settings): _base_margin(counts, settings)
        for settings in settings_grid
        for fold, counts in fold_counts.items()
    }
    run = _TrainingRun(
        booster,
        select_columns(dataset, list(dict.fromkeys([*required_cols, FOLD]))),
        base_margins,
    )
    if fold_counts:
        fold_sizes = {fold: counts.n_rows for fold, counts in fold_counts.items()}
        with _open_trainer(
            train_df, levels, fold_sizes, base_margins, n_features
        ) as trainer:
            run.train(trainer)
    return [
        replace(run.model(settings), per_fold=booster.per_fold)
        for settings in settings_grid
    ]


class _TrainingRun:
    """Tracks the trees and validation scores of models that are trained together."""

    def __init__(
        self,
        booster: Booster,
        dataset: DataFrame,
        base_margins: Mapping[ModelKey, float],
    ) -> None:
        self._booster = booster
        self._base_margins = base_margins
        self._trees: dict[ModelKey, list[Tree]] = {}
        self._history: dict[ModelKey, list[float]] = {key: [] for key in base_margins}
        self._dataset = dataset

    def train(self, trainer: Trainer) -> None:
        booster = self._booster
        if not booster.stopping:
            self._grow(trainer, None)
            return
        validation_df, metric = (
            filter_by_role(self._dataset, VALID),
            booster.stopping.metric,
        )
        if metric == LOG_LOSS:
            loss_validator = LossValidation(
                validation_df, booster.features, booster.sentinel, booster.label
            )
            with closing(loss_validator):
                self._grow(trainer, loss_validator.scores, _LOSS_CHECKED_SHARE)
        else:
            validation_df, settings_grid = materialize(validation_df), {
                key.settings for key in self._base_margins
            }
            validators = {
                s: IncrementalValidator(validation_df, metric, booster.label)
                for s in settings_grid
            }
            self._grow(trainer, partial(self._scores, validators))

    def _grow(
        self,
        trainer: Trainer,
        validate: Callable | None,
        batch_fraction: float = _CHECKED_SHARE,
    ) -> None:
        stopping, active_keys, n_completed = (
            self._booster.stopping,
            list(self._base_margins),
            0,
        )
        while active_keys:
            batch_rounds = max(_MIN_ROUNDS_PER_CHECK, int(batch_fraction * n_completed))
            target_rounds = n_completed + batch_rounds if stopping else math.inf
            trees_by_model = trainer.grow(
                {key: min(target_rounds, key.settings.rounds) for key in active_keys}
            )
            for key, (first, *rest) in trees_by_model.items():
                self._trees[key] = [
                    add_leaf_offset(first, self._base_margins[key]),
                    *rest,
                ]
            if not stopping:
                return
            new_trees = {key: self._trees[key][n_completed:] for key in active_keys}
            scores = validate(new_trees)
            for key, trees in new_trees.items():
                self._history[key] += scores.get(key, [0.0] * len(trees))
            active_keys, n_completed = [
                key for key in active_keys if not self._finish_if_due(key)
            ], target_rounds

    def model(self, settings: BoostingSettings) -> BoostedTrees:
        keys = [key for key in self._trees if key.settings == settings]
        return BoostedTrees(
            self._booster.features,
            {key.fold: self._trees[key] for key in keys},
            self._booster.sentinel,
            per_fold=True,
            history={key.fold: self._history[key] for key in keys},
        )

    def _scores(
        self,
        validators: Mapping[BoostingSettings, IncrementalValidator],
        new_trees: Mapping[ModelKey, Sequence[Tree]],
    ) -> dict[ModelKey, list[float]]:
        """Return the validation score after each new tree, one configuration at a time."""
        scores_by_model = {}
        for settings in dict.fromkeys(key.settings for key in new_trees):
            trees_by_fold = {
                key.fold: trees
                for key, trees in new_trees.items()
                if key.settings == settings
            }
            scores = validators[settings].scores(
                replace(self.model(settings), trees=trees_by_fold)
            )
            for fold, trees in trees_by_fold.items():
                scores_by_model[ModelKey(fold, settings)] = [
                    scores.get((fold, index + 1)) or 0.0 for index in range(len(trees))
                ]
        return scores_by_model

    def _finish_if_due(self, key: ModelKey) -> bool:
        best_round, stop_round = self._booster.stopping.judge(self._history[key])
        if stop_round is None and len(self._trees[key]) < key.settings.rounds:
            return False
        self._trees[key] = self._trees[key][:best_round]
        self._history[key] = self._history[key][:stop_round]
        return True


class _CompositeTrainer:
    """Dispatches each model to its assigned trainer."""

    def __init__(self, trainers: Mapping[ModelKey, Trainer]) -> None:
        self._trainers = trainers

    def grow(
        self, n_trees: Mapping[ModelKey, int]
    ) -> Mapping[ModelKey, Sequence[Tree]]:
        trees = {}
        for trainer in dict.fromkeys(self._trainers[key] for key in n_trees):
            trees |= trainer.grow(
                {k: n for k, n in n_trees.items() if self._trainers[k] is trainer}
            )
        return trees


@contextmanager
def _open_trainer(
    fitting: DataFrame,
    levels: DataFrame,
    fold_sizes: Mapping[int, int],
    base_margins: Mapping[ModelKey, float],
    n_features: int,
) -> Iterator[Trainer]:
    """Yield a trainer that uses histograms where possible.

    Unbinned models with too many distinct values fall back to exact, sort-based split finding,
    which produces the same trees.
    """
    trainers, bins = {}, {}
    unbinned_margins = {
        key: margin
        for key, margin in base_margins.items()
        if key.settings.max_bins is None
    }
    if unbinned_margins:
        value_counts = materialize(count_values(fitting))
        if fits_in_histogram(value_counts):
            bins = fit_bins(value_counts, [None])
        else:
            trainers = dict.fromkeys(
                unbinned_margins, ExactTrainer(fitting, unbinned_margins, n_features)
            )
    binned_keys = [key for key in base_margins if key not in trainers]
    if not binned_keys:
        yield _CompositeTrainer(trainers)
        return
    bin_limits = {key.settings.max_bins for key in binned_keys}
    if finite_limits := bin_limits - {None}:
        bins |= fit_level_bins(
            levels, max(n_features, 1), max(fold_sizes.values()), finite_limits
        )
    candidates = {
        bin_key: SplitCandidates(feature_bins) for bin_key, feature_bins in bins.items()
    }
    sources = (
        find_source_features(levels, bins)
        if sum(fold_sizes.values()) >= _MIN_ROWS_TO_DERIVE
        else {}
    )
    layouts = {
        fold: {
            limit: BinLayout(bins[fold, limit], sources.get((fold, limit)))
            for limit in bin_limits
        }
        for fold in fold_sizes
    }
    with BlockScanner(levels, fold_sizes, layouts) as scanner:
        growers = {
            key: TreeGrower(
                key,
                candidates[key.fold, key.settings.max_bins],
                _n_rehearsed(key, scanner),
                _min_steps(key, scanner),
            )
            for key in binned_keys
        }
        histogram_trainer = HistogramTrainer(scanner, growers, base_margins)
        yield _CompositeTrainer(
            trainers | dict.fromkeys(binned_keys, histogram_trainer)
        )


def _n_rehearsed(key: ModelKey, scanner: BlockScanner) -> int:
    """Return the number of lookahead rounds. Deep trees get more, as they need more scans."""
    # Without sampling, lookahead would only repeat the current round.
    is_sampled = min(key.settings.row_share, key.settings.column_share) < 1
    if not is_sampled:
        return 0
    if scanner.rows_per_task > _MAX_REHEARSING_TASK_ROWS:
        is_deep = key.settings.max_depth is None
        return int(is_deep and scanner.rows_per_task <= _MAX_DEEP_REHEARSING_TASK_ROWS)
    return _REHEARSED_ROUNDS * (1 if key.settings.max_depth else 2)


def _min_steps(key: ModelKey, scanner: BlockScanner) -> int:
    """Return the minimum scans per round, so all folds aggregate their roots in the same scan.

    Each fold has its own tasks, and the root is by far the largest node. Once the folds are out of
    sync, nearly every scan waits on straggler tasks that are aggregating one fold's root.
    """
    has_large_tasks = scanner.rows_per_task >= _MIN_LOCKSTEP_TASK_ROWS
    return (key.settings.max_depth or 0) if has_large_tasks else 0


class _FoldCounts(NamedTuple):
    n_rows: int
    n_others: int
    n_claims: int
    n_unlabelled: int


def _count_by_fold(levels: DataFrame) -> dict[int, _FoldCounts]:
    def count_labels(block: LevelBlock) -> Iterator[tuple[int, np.ndarray]]:
        labels = block.others[LABEL].to_numpy()
        for fold, rows in block.members():
            yield fold, np.append(
                len(rows), np.bincount(labels[rows], minlength=_NO_LABEL + 1)
            )

    totals = map_reduce_blocks(
        levels, count_labels, lambda _, partials: sum(partials).tolist()
    )
    fold_counts = {fold: _FoldCounts(*totals[fold]) for fold in sorted(totals)}
    if _NO_FOLD in fold_counts or any(
        counts.n_unlabelled for counts in fold_counts.values()
    ):
        raise ValueError("Every fitting row needs a fold and a label of 0 or 1.")
    return fold_counts


def _base_margin(counts: _FoldCounts, settings: BoostingSettings) -> float:
    """Return the log odds of the weighted claim rate."""
    weighted_claims = settings.claim_weight * counts.n_claims
    rate = min(
        max(weighted_claims / (weighted_claims + counts.n_others), _LEAST_CLAIM_RATE),
        1 - _LEAST_CLAIM_RATE,
    )
    return math.log(rate / (1 - rate))
