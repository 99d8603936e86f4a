"""Jobs that use shared devices to find SIMs belonging to the same SIM box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsieve.operators import devices
from callsieve.operators.review import CONFIRMED
from callsieve.plans.blacklists import BROAD, get_blacklisted_profiles
from callsieve.plans.run import Run, Workspace
from callsieve.session import materialize


def device_sharing_groups(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Group SIMs into connected components by shared device, so a whole SIM box can be blocked at once."""
    run = Run(spark, data_dir, workspace)
    return devices.device_groups(
        devices.device_links(run.calls()), get_blacklisted_profiles(run, blacklist)
    )


def hops_from_confirmed_fraud(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute each reachable SIM's hop count to the nearest confirmed fraud SIM in the shared-device graph."""
    run = Run(spark, data_dir, workspace)
    usage_df = materialize(
        run.calls().select("msisdn", "imei").filter(col("msisdn") != "").distinct()
    )
    sources_df = _read_confirmed_verdicts(run).join(
        usage_df.select("msisdn").distinct(), "msisdn", "left_semi"
    )
    return devices.hops_to_nearest_source(
        devices.device_links(usage_df), sources_df
    ).withColumnRenamed("nearest", "nearest_confirmed")


def suspect_devices(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Rank candidate devices for blocking, since a SIM box stays in use after its SIMs are blocked."""
    run = Run(spark, data_dir, workspace)
    return devices.suspect_devices(
        devices.device_links(run.calls()),
        get_blacklisted_profiles(run, blacklist),
        _read_confirmed_verdicts(run),
    )


def _read_confirmed_verdicts(run: Run) -> DataFrame:
    return run.verdicts().filter(col("status") == CONFIRMED)
