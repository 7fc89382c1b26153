"""Column expressions for labels and predicted probabilities."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimfold.schema import LABEL

# Probabilities are clipped to this minimum before taking the log, so the loss stays finite.
MIN_PROBABILITY = 1e-15


def claim_probability(df: DataFrame, column: str) -> Column:
    """Return the probability of class 1 from a vector, array or scalar column."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VectorUDT):
        return F.get(vector_to_array(F.col(column)), 1)
    if isinstance(data_type, ArrayType):
        return F.get(column, 1)
    return F.col(column).cast("double")


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def surprise(probability: Column) -> Column:
    """Return the negative log of the clipped probability, preserving nulls."""
    clipped = F.when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
        probability
    )
    return -F.log(clipped)


def row_log_loss(probability: str, label_col: str = LABEL) -> Column:
    """Return the log loss of each row's prediction."""
    positive_prob = F.col(probability)
    return surprise(
        F.when(F.col(label_col) == 1, positive_prob).otherwise(1 - positive_prob)
    )


def class_weight(claim_weight: float, label_col: str = LABEL) -> Column:
    """Return a sample weight of ``claim_weight`` for claims and 1 for all other rows."""
    return F.when(F.col(label_col) == 1, float(claim_weight)).otherwise(1.0)
