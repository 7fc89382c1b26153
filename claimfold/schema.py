"""Shared column names and policy table schemas."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

KEY = "id"
LABEL = "target"
PROBABILITY = "probability"

# Sentinel for missing values in the source data.
MISSING_SENTINEL = -1

# Identifies a row's source table when labelled and scoring rows are unioned.
DATASET = "dataset"
TRAIN = "train"
TEST = "test"

# A row's fold and its role for that fold's model. Scoring rows have the role TEST.
FOLD = "fold"
ROLE = "split_role"
FIT = "fit"
VALID = "valid"
HOLDOUT = "holdout"

# Policy features in column order: policyholder, region, vehicle, calculated upstream.
FEATURES = tuple("""
    ps_ind_01 ps_ind_02_cat ps_ind_03 ps_ind_04_cat ps_ind_05_cat
    ps_ind_06_bin ps_ind_07_bin ps_ind_08_bin ps_ind_09_bin ps_ind_12_bin
    ps_ind_14 ps_ind_15 ps_ind_16_bin ps_ind_17_bin ps_ind_18_bin
    ps_reg_01 ps_reg_02 ps_reg_03
    ps_car_01_cat ps_car_02_cat ps_car_03_cat ps_car_04_cat ps_car_05_cat ps_car_06_cat
    ps_car_07_cat ps_car_08_cat ps_car_09_cat ps_car_10_cat ps_car_11_cat
    ps_car_11 ps_car_12 ps_car_13 ps_car_14 ps_car_15
    ps_calc_01 ps_calc_02 ps_calc_03 ps_calc_05 ps_calc_09
    """.split())

# Floating-point features. All other features are integers.
CONTINUOUS_FEATURES = tuple("""
    ps_reg_01 ps_reg_02 ps_reg_03
    ps_car_12 ps_car_13 ps_car_14 ps_car_15
    ps_calc_01 ps_calc_02 ps_calc_03
    """.split())

# Column name substrings that identify the feature type.
CATEGORICAL_TOKEN = "_cat"
BINARY_TOKEN = "_bin"
CALCULATED_PREFIX = "ps_calc_"

INTEGER_FEATURES = tuple(name for name in FEATURES if name not in CONTINUOUS_FEATURES)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if CATEGORICAL_TOKEN in name)


def build_policy_schema(columns: Sequence[str], key: str = KEY) -> StructType:
    """Infer types from column names. Unknown features are doubles unless categorical or binary."""

    def infer_type(name: str) -> DataType:
        if name == LABEL:
            return IntegerType()
        is_discrete = CATEGORICAL_TOKEN in name or BINARY_TOKEN in name
        return (
            LongType()
            if is_discrete or name in (KEY, key, *INTEGER_FEATURES)
            else DoubleType()
        )

    return StructType([StructField(name, infer_type(name)) for name in columns])


LABELLED_SCHEMA = build_policy_schema([KEY, LABEL, *FEATURES])
SCORING_SCHEMA = build_policy_schema([KEY, *FEATURES])
