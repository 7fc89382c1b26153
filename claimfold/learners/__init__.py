"""Distributed learners, cross-validation and stacking."""
