"""Reusable DataFrame operators: ordering, de-duplication, statistics, splits,
metrics and tree-model explanation."""
