"""Feature pipelines for the four claim prediction jobs.

Each pipeline identifies feature, categorical and calculated columns in its input by name.
Step order matters: a scaled sentinel is no longer counted as missing, and the calculated
columns are used in counts and products before they are dropped.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.functions import interactions
from claimfold.functions.columns import (
    as_array,
    drop_by_prefix,
    get_feature_columns,
    union_train_test,
    names_containing,
    names_without_prefix,
    names_not_containing,
)
from claimfold.functions.missing import fill_missing, sentinel_count
from claimfold.operators.duplicates import drop_all_duplicates
from claimfold.operators.indicators import CentreFlagger, OneHotEncoder
from claimfold.operators.label_codes import LabelCoder
from claimfold.operators.row_steps import (
    CountSentinels,
    Cross,
    Multiply,
    Scale,
    SentinelToNull,
)
from claimfold.operators.splits import filter_by_role
from claimfold.operators.statistics import value_counts
from claimfold.operators.target_encoding import TargetEncoder
from claimfold.plans import presets
from claimfold.schema import (
    CALCULATED_PREFIX,
    CATEGORICAL_FEATURES,
    CATEGORICAL_TOKEN,
    FEATURES,
    FIT,
    BINARY_TOKEN,
    FOLD,
    KEY,
    LABEL,
    CONTINUOUS_FEATURES,
    MISSING_SENTINEL,
)
from claimfold.stages import Model
from claimfold.storage import materialize

# Raw features that are predictive of claims (all but the calculated columns).
BASE_FEATURES = names_without_prefix(FEATURES, CALCULATED_PREFIX)
CROSS_NAMES = [interactions.cross_name(pair) for pair in presets.CROSSES]

# Combines the labelled and scoring tables into one DataFrame with ``fold`` and ``split_role``.
Splitter = Callable[[DataFrame, DataFrame], DataFrame]


class FeatureGroup(NamedTuple):
    """An ordered group of related features that share a SQL type."""

    name: str
    members: Sequence[str]
    element_type: str = "double"


class FeatureTable(NamedTuple):
    """A table with one column per feature. ``layout`` lists features and feature groups in order.

    The fitted ``steps`` compute the same features from the ``inputs`` columns of new policies.
    """

    rows: DataFrame
    layout: Sequence[str | FeatureGroup]
    inputs: Sequence[str]
    steps: Sequence[Model]

    @property
    def features(self) -> list[str]:
        """The feature column names used for training, with groups flattened."""
        parts = (
            part.members if isinstance(part, FeatureGroup) else [part]
            for part in self.layout
        )
        return [name for names in parts for name in names]

    def packed(self, *leading_cols: str) -> DataFrame:
        """Select ``leading_cols`` and the features, packing each feature group into an array."""
        feature_cols = [
            (
                as_array(part.members, part.element_type).alias(part.name)
                if isinstance(part, FeatureGroup)
                else part
            )
            for part in self.layout
        ]
        return self.rows.select(*leading_cols, *feature_cols)


def scale_regional_ratings(df: DataFrame) -> DataFrame:
    """Multiply the regional ratings by ten."""
    return _build_rating_scaler().transform(df)


def crossed(df: DataFrame) -> DataFrame:
    """Add the feature crosses as string columns."""
    return interactions.cross_categories(df, presets.CROSSES)


def duplicate_key() -> list[Column]:
    """Return the deduplication key expressions, treating null as the sentinel."""
    values = [
        F.expr(f"coalesce({name}, {MISSING_SENTINEL}) AS _{name}")
        for name in BASE_FEATURES
    ]
    return [*values, sentinel_count(FEATURES, count_nulls=True).alias("_n_missing")]


def apply_steps(steps: Sequence[Model], df: DataFrame) -> DataFrame:
    """Apply fitted steps in order."""
    return reduce(lambda acc, step: step.transform(acc), steps, df)


def build_forest_features(
    df: DataFrame,
    fit_df: DataFrame,
    inputs: Sequence[str] = FEATURES,
    per_fold: bool = False,
) -> FeatureTable:
    """Build mean target encodings of the vehicle categories, a missing count and products.

    Encodings are fitted on ``fit_df`` and are null for unseen levels. Categorical columns outside
    the declared schema are encoded too.
    """
    base_cols = names_without_prefix(inputs, CALCULATED_PREFIX)
    excluded_cols = set(CATEGORICAL_FEATURES) - set(presets.VEHICLE_CATEGORIES)
    cat_cols = [
        name
        for name in names_containing(base_cols, CATEGORICAL_TOKEN)
        if name not in excluded_cols
    ]
    encoder = TargetEncoder(
        cat_cols, suffix="_bayes", fill_with_prior=False, per_fold=per_fold
    )
    encoding = encoder.fit(fit_df)
    products = _build_product_step(presets.PRODUCT_FACTORS)
    steps = [
        _build_rating_scaler(),
        encoding,
        CountSentinels(inputs, "nan_sum"),
        products,
    ]
    layout = [
        *base_cols,
        *encoding.output_columns,
        "nan_sum",
        FeatureGroup("products", products.output_columns),
    ]
    return FeatureTable(apply_steps(steps, df), layout, inputs, steps)


def build_leafwise_features(
    train: DataFrame, test: DataFrame, split: Splitter
) -> FeatureTable:
    """Build smoothed target encodings, a missing count, products and encoded crosses per fold.

    Each fold's target encoding is fitted only on its training rows.
    """
    inputs = get_feature_columns(train)
    base_cols = names_without_prefix(inputs, CALCULATED_PREFIX)
    pre_split_steps = _fit_cross_encoding_steps(_build_rating_scaler(), train, test)
    split_df = split(
        apply_steps(pre_split_steps, train), apply_steps(pre_split_steps, test)
    )
    cat_cols = names_containing(base_cols, CATEGORICAL_TOKEN)
    encoder = TargetEncoder(cat_cols, presets.LEAFWISE_SMOOTHING, per_fold=True)
    encoding = encoder.fit(filter_by_role(split_df, FIT))
    products = _build_product_step(CONTINUOUS_FEATURES)
    post_split_steps = [encoding, CountSentinels(inputs, "nan_sum"), products]
    layout = [
        *base_cols,
        FeatureGroup("category_avgs", encoding.output_columns),
        "nan_sum",
        FeatureGroup("products", products.output_columns),
        *CROSS_NAMES,
    ]
    return FeatureTable(
        apply_steps(post_split_steps, split_df),
        layout,
        inputs,
        pre_split_steps + post_split_steps,
    )


def build_depthwise_features(
    train: DataFrame, test: DataFrame, split: Splitter, n_folds: int | None = None
) -> FeatureTable:
    """Convert sentinels to null, then add encoded crosses and per-fold smoothed target encodings.

    Uses the selected features plus any non-calculated features outside the declared schema. Each
    fold's target encoding is fitted only on its training rows. If those are simply the other folds
    of ``train``, pass ``n_folds`` so that each row is aggregated only once.
    """
    extra_cols = [
        name
        for name in get_feature_columns(train, [KEY, LABEL, FOLD])
        if name not in FEATURES
    ]
    selected_cols = [
        name for name in presets.SELECTED_FEATURES if name in train.columns
    ]
    inputs = [*selected_cols, *names_without_prefix(extra_cols, CALCULATED_PREFIX)]
    pre_split_steps = _fit_cross_encoding_steps(SentinelToNull(inputs), train, test)
    labelled_df = apply_steps(pre_split_steps, train)
    split_df = split(labelled_df, apply_steps(pre_split_steps, test))
    cat_cols = names_containing([*inputs, *CROSS_NAMES], CATEGORICAL_TOKEN)
    encoder = TargetEncoder(cat_cols, presets.DEPTHWISE_SMOOTHING, per_fold=True)
    if n_folds:
        encoding = encoder.fit_out_of_fold(labelled_df, n_folds)
    else:
        encoding = encoder.fit(filter_by_role(split_df, FIT))
    layout = [*inputs, *CROSS_NAMES, *encoding.output_columns]
    return FeatureTable(
        encoding.transform(split_df), layout, inputs, [*pre_split_steps, encoding]
    )


def build_stacked_features(train: DataFrame, test: DataFrame) -> FeatureTable:
    """Build a product, a missing count, median/mean flags and one-hot columns for both datasets.

    All steps are fitted on the full labelled table; labelled rows that have a duplicate are
    dropped afterwards.
    """
    inputs = get_feature_columns(train)
    base_cols = names_without_prefix(inputs, CALCULATED_PREFIX)
    train = fill_missing(train, inputs)
    counts = materialize(value_counts(train, base_cols))
    flags = CentreFlagger(names_not_containing(base_cols, BINARY_TOKEN)).fit_counts(
        counts
    )
    one_hot = OneHotEncoder(base_cols).fit_counts(counts)
    missing_counter = CountSentinels(inputs, "negative_one_vals")
    product = Multiply([presets.STACKED_PRODUCT])
    train, test = (
        drop_by_prefix(missing_counter.transform(df), CALCULATED_PREFIX)
        for df in (train, test)
    )

    # All other features derive from these columns, so deduplicate before widening the rows.
    deduplicated_df = drop_all_duplicates(train, [*base_cols, missing_counter.output])
    feature_steps = [product, flags, one_hot]
    layout = [
        *base_cols,
        *product.output_columns,
        missing_counter.output,
        FeatureGroup("median_range", flags.flags_of("median"), "int"),
        FeatureGroup("mean_range", flags.flags_of("mean"), "int"),
        FeatureGroup("one_hot", one_hot.output_columns, "int"),
    ]
    features_df = apply_steps(feature_steps, union_train_test(deduplicated_df, test))
    return FeatureTable(features_df, layout, inputs, [missing_counter, *feature_steps])


def _build_rating_scaler() -> Scale:
    return Scale(presets.REGIONAL_RATINGS, 10)


def _build_product_step(factors: Sequence[str]) -> Multiply:
    pairs = combinations(factors, 2)
    return Multiply(
        [pair for pair in pairs if not pair[0].startswith(CALCULATED_PREFIX)]
    )


def _fit_cross_encoding_steps(
    first_step: Model, train: DataFrame, test: DataFrame
) -> list[Model]:
    """Fit shared cross codes on both tables. The target is unused, so this runs before splitting."""
    steps = [first_step, Cross(presets.CROSSES)]
    return [
        *steps,
        LabelCoder(CROSS_NAMES).fit(apply_steps(steps, union_train_test(train, test))),
    ]
