"""Incremental profile refresh for newly arrived records.

Distinct counts are not additive: a callee seen last week and again today is still one callee.
Profiles of subscribers with new records are therefore recomputed from their full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from callsieve.operators.cohort import Cohort
from callsieve.operators.joins import join_null_safe
from callsieve.session import materialize


def upsert_profiles(
    profiles: DataFrame, all_calls: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Recompute and upsert the profiles of subscribers in ``arrivals``, which ``all_calls`` must already include.

    ``outcome`` is ``inserted`` for subscribers added by this or an earlier refresh, ``updated`` for any
    other subscriber that has had new records, and ``kept`` otherwise.
    """
    if "outcome" not in profiles.columns:
        profiles = profiles.withColumn("outcome", lit("kept"))
    rebuilt = materialize(
        Cohort(arrivals).profiles(all_calls, profiles.drop("msisdn", "outcome").columns)
    )
    original_keys = profiles.filter(col("outcome") != "inserted").select(
        "msisdn", lit("updated").alias("outcome")
    )
    upserts = join_null_safe(rebuilt, original_keys, ["msisdn"], "left").fillna(
        {"outcome": "inserted"}
    )
    return upserts.unionByName(
        join_null_safe(profiles, rebuilt.select("msisdn"), ["msisdn"], "left_anti")
    )
