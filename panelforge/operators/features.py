"""Model features: numeric columns plus one 0/1 indicator per category value.

Category levels are the distinct non-NULL values over all rows, collected once
(they are team and position codes, a bounded set; the collection is capped).
A NULL category gives 0 in every indicator. Missing numeric values are filled
with the training rows' median so tree learners never see NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class FeatureSpec:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    amount: str  # the salary column whose log1p is the label

    def without(self, column: str) -> "FeatureSpec":
        return FeatureSpec(tuple(c for c in self.numeric if c != column), self.categorical, self.amount)


def category_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each categorical column."""
    out = {}
    for c in columns:
        rows = (
            df.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("v")).distinct()
            .orderBy("v").limit(MAX_LEVELS + 1).collect()
        )
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} distinct values")
        out[c] = [r.v for r in rows]
    return out


def feature_names(spec: FeatureSpec, levels: dict[str, list[str]]) -> list[str]:
    return [*spec.numeric, *[f"{c}_{v}" for c in spec.categorical for v in levels[c]]]


def indicator_columns(spec: FeatureSpec, levels: dict[str, list[str]]) -> dict[str, object]:
    return {
        f"{c}_{v}": F.when(F.col(c).cast("string") == F.lit(v), 1.0).otherwise(0.0)
        for c in spec.categorical
        for v in levels[c]
    }


def with_features(df: DataFrame, spec: FeatureSpec, levels: dict[str, list[str]]) -> DataFrame:
    """Adds `label` and one double column per feature (numeric ones may be NULL)."""
    cols = {c: F.col(c).cast("double") for c in spec.numeric}
    cols.update(indicator_columns(spec, levels))
    cols["label"] = F.log1p(F.col(spec.amount))
    return df.withColumns(cols)


def long_features(df: DataFrame, spec: FeatureSpec, levels: dict[str, list[str]], key: Sequence[str]) -> DataFrame:
    """(key..., feature, value, label): one row per row and feature."""
    wide = with_features(df, spec, levels)
    names = feature_names(spec, levels)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in names])
    return wide.select(*key, F.inline(pairs), "label").select(*key, "feature", "value", "label")


def vector_pipeline(spec: FeatureSpec, levels: dict[str, list[str]], empty: Sequence[str] = ()) -> Pipeline:
    """Median imputation of numeric features, then one `features` vector.

    Features named in `empty` have no value in the training rows and so no median;
    their gaps are filled with 0.
    """
    filled = [f"_filled_{c}" for c in spec.numeric]
    names = feature_names(spec, levels)
    stages = []
    known = [c for c in spec.numeric if c not in set(empty)]
    if known:
        outputs = [f"_filled_{c}" for c in known]
        stages.append(Imputer(strategy="median", inputCols=known, outputCols=outputs))
    if empty:
        columns = ", ".join(f"coalesce(`{c}`, 0.0D) AS `_filled_{c}`" for c in empty)
        stages.append(SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"))
    stages.append(
        VectorAssembler(inputCols=[*filled, *names[len(spec.numeric):]], outputCol="features", handleInvalid="keep")
    )
    return Pipeline(stages=stages)


def fit_vectors(train: DataFrame, spec: FeatureSpec, levels: dict[str, list[str]]) -> PipelineModel:
    return vector_pipeline(spec, levels).fit(train)
