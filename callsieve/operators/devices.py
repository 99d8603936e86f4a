"""Link analysis of SIMs that share devices.

A SIM box rotates its SIMs through its radio modules, so chains of shared IMEIs connect the SIMs of one box.
All operations use ``(msisdn, imei)`` links rather than subscriber pairs, so the cost stays
linear even if a single IMEI was cloned onto a third of all phones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from callsieve.functions import calls as call
from callsieve.operators.graph import connected_components, nearest_sources
from callsieve.operators.joins import salted_lookup, with_membership
from callsieve.operators.ordering import with_rank
from callsieve.session import materialize


def device_links(calls: DataFrame) -> DataFrame:
    """Return the distinct ``(msisdn, imei)`` pairs, excluding blank MSISDNs and placeholder IMEIs."""
    return (
        calls.select("msisdn", "imei")
        .filter((col("msisdn") != "") & call.has_valid_imei())
        .distinct()
    )


def suspect_devices(
    links: DataFrame, suspects: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Rank the devices used by suspected or confirmed fraudsters, by descending confirmed and suspect counts.

    ``bystanders`` counts the device's other users, who would also lose service if it were blocked.
    """
    subscriber_flags = suspects.select("msisdn", lit(True).alias("suspect")).join(
        confirmed.select("msisdn", lit(True).alias("confirmed")), "msisdn", "full"
    )
    device_stats = (
        salted_lookup(
            materialize(links), subscriber_flags, "msisdn", spread_by="imei", how="left"
        )
        .groupBy("imei")
        .agg(
            count("*").alias("subscribers"),
            count("confirmed").alias("confirmed"),
            count("suspect").alias("suspects"),
            count_if(coalesce("suspect", "confirmed").isNull()).alias("bystanders"),
        )
        .filter("bystanders < subscribers")
    )
    return with_rank(
        device_stats, [desc("confirmed"), desc("suspects"), "bystanders", "imei"]
    ).drop("rank_total")


def device_groups(links: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return each subscriber who shares a device, with their group's key, size, device count and suspect count."""
    links = materialize(links)
    first_users = materialize(_first_user_per_device(links))
    edges = _shared_device_links(links, first_users).selectExpr(
        "msisdn AS a", "first_user AS b"
    )
    members = connected_components(edges).toDF("msisdn", "group_key")
    # All users of a device are in the same group, so attribute it to its first user to avoid double counting.
    device_counts = first_users.groupBy(col("first_user").alias("msisdn")).agg(
        count("*").alias("devices")
    )
    enriched = with_membership(
        members.join(device_counts, "msisdn", "left"), suspects, ["msisdn"], "suspect"
    )
    group_stats = enriched.groupBy("group_key").agg(
        count("*").alias("group_size"),
        F.sum("devices").alias("group_devices"),
        count_if("suspect").alias("group_suspects"),
    )
    return salted_lookup(members, group_stats, "group_key", spread_by="msisdn").select(
        "msisdn", *group_stats.columns
    )


def hops_to_nearest_source(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the ``nearest`` source for each subscriber reachable from ``sources`` via shared devices.

    Ties go to the smallest source MSISDN. The graph is bipartite, with SIM nodes prefixed by ``s`` and
    device nodes by ``d``, so one hop spans two edges.
    """
    links = materialize(links)
    edges = materialize(
        _shared_device_links(links, _first_user_per_device(links)).selectExpr(
            "'s' || msisdn AS a", "'d' || imei AS b"
        )
    )
    distances = nearest_sources(
        edges, materialize(sources.selectExpr("'s' || msisdn AS node"))
    )
    sims = distances.filter(col("node").startswith("s"))
    return sims.selectExpr(
        "substr(node, 2) AS msisdn",
        "int(steps div 2) AS hops",
        "substr(source, 2) AS nearest",
    )


def _first_user_per_device(links: DataFrame) -> DataFrame:
    return links.groupBy("imei").agg(
        F.min("msisdn").alias("first_user"), count("*").alias("users")
    )


def _shared_device_links(links: DataFrame, first_users: DataFrame) -> DataFrame:
    """Return the links to devices with more than one user."""
    return salted_lookup(
        links, first_users.filter("users > 1"), "imei", spread_by="msisdn"
    )
