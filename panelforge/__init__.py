"""Panel analytics on Spark.

Builds an entity-by-season panel from raw batting, advanced-metric and salary
lines, profiles it, fits tree-ensemble salary models in time order and explains
their errors. Every job is a DataFrame plan; Python runs on executors only for
vectorised per-partition helpers (tree attributions, trailing windows).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
