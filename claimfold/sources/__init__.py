"""Readers and writers for policy tables, CSV deliveries, job outputs and the run log."""
