"""Claim prediction on Spark: features, cross-validation, tree ensembles and stacking."""

__version__ = "0.1.0"
