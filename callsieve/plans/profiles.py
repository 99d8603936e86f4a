"""Jobs that aggregate call records into subscriber profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsieve.operators import listings, sketches
from callsieve.operators.profiles import (
    BASIC_FEATURES,
    OUTLIER_FEATURES,
    PROFILE_FEATURES,
    build_profiles,
    clean_features,
)
from callsieve.plans.run import BASIC_PROFILES, PROFILES, Run, Workspace
from callsieve.sources.tables import create_small_df


def subscriber_features(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the 16-feature subscriber profile table, sorted by MSISDN for efficient lookups.

    Pass ``profiles`` to reuse profiles just built from the call records; any extra columns are not written.
    """
    run = Run(spark, data_dir, workspace)
    if profiles is None:
        profiles = build_profiles(run.calls(), PROFILE_FEATURES)
    return run.table(PROFILES).replace(
        profiles.select("msisdn", *PROFILE_FEATURES), sort_by="msisdn"
    )


def basic_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rebuild the 12-feature profile table, which aggregates across all call types."""
    run = Run(spark, data_dir, workspace)
    return run.table(BASIC_PROFILES).replace(
        build_profiles(run.calls(), BASIC_FEATURES)
    )


def outlier_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the 13 per-subscriber features used for outlier detection."""
    return Run(spark, data_dir, workspace).profiles(OUTLIER_FEATURES)


def approx_subscriber_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate each profile's distinct counts in fixed memory, for quick screening."""
    return sketches.approx_profiles(Run(spark, data_dir, workspace).calls())


def clean_feature_matrix(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the stored profiles as model input: doubles with no missing values, in the model's feature order."""
    run = Run(spark, data_dir, workspace)
    run.require(subscriber_features)
    return clean_features(run.stored_profiles(), PROFILE_FEATURES)


def lookup_subscribers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Return the stored profile for each analyst lookup request, or only for ``numbers`` if given."""
    run = Run(spark, data_dir, workspace)
    run.require(subscriber_features)
    return listings.lookup_subscribers(*load_requests_and_profiles(run, numbers))


def load_requests_and_profiles(
    run: Run, numbers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Load the lookup requests and the stored profiles to match them against.

    A short list of ``numbers``, if given, replaces the request table. The filter is pushed down to the
    scan, which skips the parts of the sorted profile table that cannot contain them.
    """
    if not numbers:
        return run.input("lookup_requests"), run.stored_profiles()
    requests_df = create_small_df(
        run.spark, list(enumerate(numbers, start=1)), "request_id BIGINT, msisdn STRING"
    )
    requested_msisdns = [
        row.msisdn for row in listings.normalize_request_numbers(requests_df).collect()
    ]
    return requests_df, run.stored_profiles().filter(
        col("msisdn").isin(requested_msisdns)
    )
