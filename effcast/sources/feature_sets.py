"""Named, ordered feature sets (order column first, target last)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSet:
    name: str
    order: str
    features: tuple[str, ...]
    target: str

    @property
    def measures(self) -> list[str]:
        """Features then target: the columns that are scaled and lagged."""
        return [*self.features, self.target]

    @property
    def columns(self) -> list[str]:
        return [self.order, *self.features, self.target]


def load_feature_set(feature_sets: DataFrame, name: str) -> FeatureSet:
    """Read one set from the feature set table; an unknown name is an error.

    A set has at most a few dozen rows, so it is the one thing collected.
    """
    rows = (feature_sets.where(F.col("set_name") == name).select("position", "column_name", "role")
            .distinct().orderBy("position").collect())
    if not rows:
        raise ValueError(f"unknown feature set {name!r}")
    order = [r.column_name for r in rows if r.role == "order"]
    target = [r.column_name for r in rows if r.role == "target"]
    features = tuple(r.column_name for r in rows if r.role == "feature")
    if len(order) != 1 or len(target) != 1:
        raise ValueError(f"feature set {name!r} needs one order and one target column")
    return FeatureSet(name, order[0], features, target[0])
