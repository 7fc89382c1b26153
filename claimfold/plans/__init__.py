"""End-to-end jobs on the policy tables, with their feature pipelines and settings."""
