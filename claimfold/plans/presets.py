"""Column lists and hyperparameters for the claim prediction jobs."""

from claimfold.learners.boosting import BoostingSettings, EarlyStopping
from claimfold.learners.forest import ForestSettings
from claimfold.learners.symmetric import SymmetricSettings
from claimfold.operators.metrics import GINI, LOG_LOSS
from claimfold.operators.target_encoding import Smoothing
from claimfold.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES

# Regional ratings whose raw values are multiples of 0.1.
REGIONAL_RATINGS = ("ps_reg_01", "ps_reg_02")

VEHICLE_CATEGORIES = tuple(
    name for name in CATEGORICAL_FEATURES if name.startswith("ps_car_")
)
VEHICLE_MODEL = "ps_car_11_cat"

# Ordered input columns for the forest job's pairwise products.
PRODUCT_FACTORS = (
    *CONTINUOUS_FEATURES,
    "ps_ind_01",
    "ps_ind_02_cat",
    "ps_ind_03",
    "ps_ind_14",
    "ps_ind_15",
)

# Input columns for the stacked ensemble's only product feature.
STACKED_PRODUCT = ("ps_car_13", "ps_reg_03")

# Column pairs combined into categorical feature crosses.
CROSSES = (("ps_reg_01", "ps_car_02_cat"), ("ps_reg_01", "ps_car_04_cat"))

# Features for depth-wise boosting, in descending order of importance.
SELECTED_FEATURES = tuple("""
    ps_car_13 ps_reg_03 ps_ind_05_cat ps_ind_03 ps_ind_15 ps_reg_02 ps_car_14 ps_car_12
    ps_car_01_cat ps_car_07_cat ps_ind_17_bin ps_car_03_cat ps_reg_01 ps_car_15 ps_ind_01
    ps_ind_16_bin ps_ind_07_bin ps_car_06_cat ps_car_04_cat ps_ind_06_bin ps_car_09_cat
    ps_car_02_cat ps_ind_02_cat ps_car_11 ps_car_05_cat ps_calc_09 ps_calc_05 ps_ind_08_bin
    ps_car_08_cat ps_ind_09_bin ps_ind_04_cat ps_ind_18_bin ps_ind_12_bin ps_ind_14
    """.split())

# Split sizes and seeds for the validation schemes.
N_FOLDS = 5
N_STACKING_FOLDS = 3
N_REPEATS = 3
HOLDOUT_SHARE = 0.2
KFOLD_SEED = 1
STACKING_SEED = 2016
FOREST_SEED = 1234
OUTER_SEED = 789
INNER_SEED = 456

DEPTHWISE_SMOOTHING = Smoothing(midpoint=200, width=10)
LEAFWISE_SMOOTHING = Smoothing(midpoint=500, width=1)

EARLY_STOPPING_PATIENCE = 5
STOP_ON_LOSS = EarlyStopping(LOG_LOSS, EARLY_STOPPING_PATIENCE)
STOP_ON_GINI = EarlyStopping(GINI, EARLY_STOPPING_PATIENCE)

LEAFWISE = BoostingSettings(
    rounds=3000,
    learning_rate=0.02,
    max_depth=5,
    max_leaves=20,
    min_leaf_rows=500,
    min_gain=5,
    l1=10,
    l2=2,
    row_share=0.8,
    resample_every=5,
    column_share=0.8,
)

DEPTHWISE = BoostingSettings(
    rounds=400,
    learning_rate=0.07,
    max_depth=4,
    min_leaf_hessian=6,
    min_gain=10,
    l1=8,
    l2=1.3,
    claim_weight=1.6,
    row_share=0.8,
    column_share=0.8,
)

PLAIN = BoostingSettings(rounds=100, learning_rate=0.1, max_depth=5, second_order=False)

# The base models of the stacked ensemble.
BASE_MODELS = {
    "leafwise": BoostingSettings(
        rounds=1250,
        learning_rate=0.01,
        max_depth=None,
        max_leaves=31,
        min_leaf_rows=500,
        min_leaf_hessian=0.001,
        row_share=0.8,
        resample_every=10,
        column_share=0.8,
        max_bins=10,
    ),
    "depthwise": BoostingSettings(
        rounds=1000,
        learning_rate=0.02,
        max_depth=4,
        min_leaf_hessian=1,
        l2=1,
        row_share=0.9,
        column_share=0.9,
    ),
    "plain": PLAIN,
}

# Two size-limited forests, available as additional base models.
LIMITED_FOREST = ForestSettings(
    n_trees=200, max_depth=6, min_split_rows=70, min_leaf_rows=30, features_tried=6
)
RANDOMISED_TREES = ForestSettings(
    n_trees=155,
    max_depth=6,
    min_split_rows=40,
    min_leaf_rows=18,
    features_tried=11,
    bootstrap=False,
    random_thresholds=True,
)

# A symmetric-tree booster, also available as an additional base model.
SYMMETRIC = SymmetricSettings(
    rounds=900,
    learning_rate=0.03,
    depth=8,
    l2=3.5,
    newton_steps=4,
    max_thresholds=8,
    column_share=0.95,
)

# Maps run log parameter names to ``BoostingSettings`` fields for leaf-wise runs.
_LOG_PARAM_TO_SETTING = {
    "num_leaves": "max_leaves",
    "max_depth": "max_depth",
    "min_data_in_leaf": "min_leaf_rows",
    "learning_rate": "learning_rate",
    "lambda_l1": "l1",
    "lambda_l2": "l2",
    "feature_fraction": "column_share",
    "bagging_fraction": "row_share",
    "bagging_freq": "resample_every",
    "min_split_gain": "min_gain",
}


def to_run_log_params(settings: BoostingSettings) -> dict[str, float]:
    """Return a booster's settings keyed by the parameter names in existing run log entries."""
    return {
        param: getattr(settings, field)
        for param, field in _LOG_PARAM_TO_SETTING.items()
    }
