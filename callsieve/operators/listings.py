"""Analyst-facing views: ranked and paginated lists, severity bands and subscriber lookups."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    right,
    row_number,
    struct,
    when,
)

from callsieve.functions.arithmetic import ceil_div, to_hundredths
from callsieve.functions.text import matches_search, strip_whitespace
from callsieve.operators.evaluation import THRESHOLD
from callsieve.operators.joins import salted_lookup
from callsieve.operators.ordering import top_ranked, with_rank

PAGE_SIZE = 20
SORT_ORDERS = ("default", "shortest", "diverse", "both")
SORT_FEATURES = ("out_calls", "out_avg_duration", "out_diversity")
CRITICAL_SCORE = 0.9

# Features displayed in a model run's listings.
SHOWN_FEATURES = (
    "out_calls",
    "in_calls",
    "out_diversity",
    "in_diversity",
    "out_duration",
    "in_duration",
    "locations",
    "active_hours",
    "devices",
    "out_peers",
    "in_peers",
    "active_days",
)

# Maps each indicator to (comparison operator, "high" threshold, optional "medium" threshold).
SEVERITY_BOUNDS = {
    "out_calls": (operator.gt, 100, 30),
    "out_diversity": (operator.ge, 85, 50),
    "locations": (operator.le, 3, None),
    "active_hours": (operator.le, 3, None),
    "devices": (operator.ge, 3, None),
    "calls": (operator.gt, 1000, 200),
    "short_call_pct": (operator.gt, 70, 40),
    "calls_per_day": (operator.gt, 50, 20),
}


def order_by_activity() -> list[Column]:
    """Return the default sort columns (most outgoing calls first), also used as tie-breakers for other orders."""
    return [desc("out_calls"), asc_nulls_last("msisdn")]


def order_by_score() -> list[Column]:
    """Return the sort columns for scored subscribers, highest score first."""
    return [desc("score"), asc_nulls_last("msisdn")]


def top_suspects(suspects: DataFrame, limit: int) -> DataFrame:
    """Return the top suspects by outgoing calls, with the last six characters of each MSISDN for masked display."""
    return top_ranked(suspects, order_by_activity(), limit).select(
        "rank",
        "msisdn",
        right("msisdn", lit(6)).alias("msisdn_tail"),
        "out_calls",
        "out_diversity",
        "locations",
        "devices",
    )


def rank_suspects(
    suspects: DataFrame,
    sort_orders: Sequence[str] = SORT_ORDERS,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rank suspects once per ``sort_order``, returning all rows or one ``page`` with the :func:`paginate` columns.

    Nulls sort as the largest value and are only replaced with 0 after ranking.
    """
    if page is not None:
        total = suspects.count()
        pages = {
            order: get_page(suspects, get_sort_columns(order), page, page_size, total)
            for order in sort_orders
        }
        tagged_pages = [
            df.withColumn("sort_order", lit(order)) for order, df in pages.items()
        ]
        return reduce(DataFrame.unionByName, tagged_pages).fillna(0)
    keys = [
        struct(lit(order).alias("sort_order"), _sort_key(order).alias("sort_key"))
        for order in sort_orders
    ]
    keyed = suspects.select(inline(array(*keys)), "*")
    return (
        paginate(keyed, ["sort_key", *order_by_activity()], ["sort_order"], page_size)
        .drop("sort_key")
        .fillna(0)
    )


def get_sort_columns(sort_order: str) -> list[Column]:
    """Return the sort columns for one of the ``SORT_ORDERS``, including tie-breakers."""
    return [_sort_key(sort_order), *order_by_activity()]


def get_page(
    df: DataFrame,
    order_by: Sequence[Column | str],
    page: int,
    page_size: int,
    total: int,
) -> DataFrame:
    """Return one page of a DataFrame of ``total`` rows, with the :func:`paginate` columns. Avoids a full sort."""
    if page < 1 or page_size < 1:
        raise ValueError("Pages and page sizes count from 1")
    offset = min((page - 1) * page_size, total)
    rank = row_number().over(Window.orderBy(*order_by)) + offset
    page_cols = {
        "rank": rank,
        "total": lit(total),
        "page": lit(page),
        "pages": lit(-(-total // page_size)),
    }
    page_df = df.orderBy(*order_by).offset(offset).limit(page_size)
    return page_df.withColumns(
        {name: value.cast("long") for name, value in page_cols.items()}
    )


def count_matches(df: DataFrame, queries: Sequence[str]) -> dict[str, int]:
    """Count the rows matching each search query in a single pass."""
    counts = df.agg(
        array(*[count_if(matches_search(col("msisdn"), query)) for query in queries])
    ).first()[0]
    return dict(zip(queries, counts))


def search_pages(
    suspects: DataFrame, requests: Sequence[tuple[str, int]], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the results for a batch of ``(query, page)`` search requests, ranked by most outgoing calls."""
    totals = count_matches(suspects, [query for query, _ in requests])

    def get_search_page(query: str, page: int) -> DataFrame:
        page_df = get_page(
            filter_by_search(suspects, query),
            order_by_activity(),
            page,
            page_size,
            totals[query],
        )
        return page_df.withColumn("search_text", lit(query))

    return reduce(
        DataFrame.unionByName,
        [get_search_page(*request) for request in dict.fromkeys(map(tuple, requests))],
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add each row's ``rank`` and ``page`` within its group, plus the group's ``total`` rows and ``pages``."""
    ranked = with_rank(df, order_by, partition_by).withColumnRenamed(
        "rank_total", "total"
    )
    page_cols = {
        "page": ceil_div("rank", page_size),
        "pages": ceil_div("total", page_size),
    }
    return ranked.withColumns(page_cols)


def filter_by_search(df: DataFrame, query: str) -> DataFrame:
    """Return the rows whose MSISDN matches the search query."""
    return df.filter(matches_search(col("msisdn"), query))


def filter_by_page(ranked: DataFrame, page: int | None) -> DataFrame:
    """Return one page of a paginated DataFrame, or all rows if ``page`` is None."""
    return ranked if page is None else ranked.filter(col("page") == page)


def training_suspects(training_rows: DataFrame) -> DataFrame:
    """Return the distinct subscribers labelled as fraud in each model run's training set."""
    return (
        training_rows.filter(col("label") == 1).select("run_name", "msisdn").distinct()
    )


def flagged_suspects(test_rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the subscribers scored above ``threshold`` in each model run, with their highest score and its band."""
    return (
        test_rows.filter((col("score") > threshold) & (col("score") <= 1))
        .groupBy("run_name", "msisdn")
        .agg(F.max("score").alias("score"))
        .withColumn(
            "score_band",
            when(col("score") >= CRITICAL_SCORE, "high").otherwise("medium"),
        )
    )


def rank_per_run(
    subscribers: DataFrame,
    profiles: DataFrame,
    order_by: Sequence[Column | str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Join ``subscribers`` to their profiles, dropping those without one, then rank and paginate per run."""
    enriched = subscribers.join(
        profiles.select("msisdn", *SHOWN_FEATURES).fillna(0), "msisdn"
    )
    detail_cols = [*subscribers.drop("run_name", "msisdn").columns, *SHOWN_FEATURES]
    return paginate(enriched, order_by, ["run_name"], page_size).select(
        "run_name", "msisdn", "rank", "page", "total", *detail_cols
    )


def with_severity_bands(suspects: DataFrame) -> DataFrame:
    """Classify the severity of each indicator present in ``suspects`` as ``high``, ``medium`` or ``none``."""
    bands = []
    for feature, (compare, high, medium) in SEVERITY_BOUNDS.items():
        if feature in suspects.columns:
            band = when(compare(col(feature), high), "high")
            if medium is not None:
                band = band.when(compare(col(feature), medium), "medium")
            bands.append(band.otherwise("none").alias(f"{feature}_band"))
    return suspects.select("msisdn", *bands)


def normalize_request_numbers(requests: DataFrame) -> DataFrame:
    """Trim whitespace from each request's MSISDN, returning ``''`` for missing input."""
    return requests.select("request_id", strip_whitespace("msisdn").alias("msisdn"))


def lookup_subscribers(
    requests: DataFrame, profiles: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Look up the profile for each request. Blank and unknown MSISDNs never match."""
    valid_profiles = profiles.filter(col("msisdn") != "")
    how = "left" if keep_unmatched else "inner"
    joined = salted_lookup(
        normalize_request_numbers(requests),
        valid_profiles,
        "msisdn",
        spread_by="request_id",
        how=how,
    )
    return joined.select("request_id", *profiles.columns)


def _sort_key(order: str) -> Column:
    """Build an ascending numeric sort key for ``order``. Values are in hundredths to keep subtraction exact."""
    duration = to_hundredths("out_avg_duration")
    diversity = to_hundredths("out_diversity")
    sort_specs = {
        "default": (col("out_calls"), -1),
        "shortest": (duration, 1),
        "diverse": (diversity, -1),
        "both": (diversity - duration, -1),
    }
    if order not in sort_specs:
        raise ValueError(
            f"Unknown sort order {order!r}; choose from {', '.join(SORT_ORDERS)}"
        )
    value, sign = sort_specs[order]
    return coalesce((value * sign).cast("double"), lit(sign * float("inf")))
