"""Z-score standardisation of features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop

from callsieve.functions.arithmetic import number_or_zero
from callsieve.operators.profiles import clean_features
from callsieve.sources.formats import PARQUET
from callsieve.sources.tables import create_small_df

_SCHEMA = "position INT, feature STRING, mean DOUBLE, deviation DOUBLE"


@dataclass(frozen=True)
class Scaler:
    """Each feature's mean and population standard deviation, with missing values treated as 0."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, profiles: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit the scaler. Detect constant features by min == max, since merging partial moments adds rounding error."""
        agg_exprs = [
            array(*map(agg_func, features))
            for agg_func in (avg, stddev_pop, F.min, F.max)
        ]
        stats = clean_features(profiles, features).agg(*agg_exprs).first()
        means, stddevs = {}, {}
        for feature, mean, stddev, min_value, max_value in zip(features, *stats):
            means[feature], stddevs[feature] = (
                (min_value or 0.0, 0.0) if min_value == max_value else (mean, stddev)
            )
        return cls(means, stddevs)

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def z(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 if it was constant in the training data."""
        stddev = self.deviations[feature]
        return (
            (number_or_zero(feature) - self.means[feature]) / stddev
            if stddev
            else lit(0.0)
        )

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Replace each feature with its z-score (see :meth:`z`)."""
        return profiles.withColumns(
            {feature: self.z(feature) for feature in self.features}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (index, name, self.means[name], self.deviations[name])
            for index, name in enumerate(self.features)
        ]
        PARQUET.write(create_small_df(spark, rows, _SCHEMA), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        rows = sorted(PARQUET.read(spark, _SCHEMA, folder).collect())
        return cls(
            {row.feature: row.mean for row in rows},
            {row.feature: row.deviation for row in rows},
        )
