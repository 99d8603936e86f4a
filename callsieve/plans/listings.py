"""Jobs that serve paginated listings for analysts.

``blacklist`` selects the broad or strict blacklist. ``search`` filters a listing before it is ranked,
and ``page`` selects one page of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import listings
from callsieve.operators.listings import PAGE_SIZE
from callsieve.operators.sampling import is_test, is_train
from callsieve.plans.blacklists import BROAD, get_blacklisted_profiles
from callsieve.plans.run import Run, Workspace

# Default (search text, page) requests.
DEFAULT_SEARCHES = (("", 2), ("55", 1), ("4%7", 1), ("1_3", 1))


def rank_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
    orders: Sequence[str] = listings.SORT_ORDERS,
    search: str = "",
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rank the blacklist by call volume, shortest average duration, diversity, and the last two combined."""
    run = Run(spark, data_dir, workspace)
    display_columns = ["msisdn", *listings.SORT_FEATURES]
    suspects_df = run.settled(
        listings.filter_by_search(
            get_blacklisted_profiles(run, blacklist, *listings.SORT_FEATURES), search
        ).select(display_columns)
    )
    return listings.rank_suspects(suspects_df, orders, page, page_size).select(
        "sort_order", "rank", "page", *display_columns
    )


def search_blacklist(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
    searches: Sequence[tuple[str, int]] = DEFAULT_SEARCHES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the requested page of blacklisted MSISDNs that match each search text."""
    run = Run(spark, data_dir, workspace)
    pages_df = listings.search_pages(
        run.settled(get_blacklisted_profiles(run, blacklist)), searches, page_size
    )
    return pages_df.select(
        "search_text", "page", "rank", "msisdn", "out_calls", "total", "pages"
    )


def review_suggestions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
    count: int = 50,
) -> DataFrame:
    """Suggest the blacklisted subscribers with the most outgoing calls for review."""
    return listings.top_suspects(
        get_blacklisted_profiles(Run(spark, data_dir, workspace), blacklist), count
    )


def severity_bands(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Assign a severity band (high, medium or none) to eight indicators for each blacklisted subscriber."""
    return listings.with_severity_bands(
        get_blacklisted_profiles(
            Run(spark, data_dir, workspace), blacklist, *listings.SEVERITY_BOUNDS
        )
    )


def rank_train_suspects(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    search: str = "",
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rank each past run's fraud-labelled training subscribers by call volume, with their current profiles."""
    run = Run(spark, data_dir, workspace)
    train_positives_df = listings.filter_by_search(
        listings.training_suspects(run.input("past_scores").filter(is_train())), search
    )
    profiles_df = run.profiles_of(train_positives_df, listings.SHOWN_FEATURES)
    return listings.filter_by_page(
        listings.rank_per_run(
            train_positives_df, profiles_df, listings.order_by_activity(), page_size
        ),
        page,
    )


def rank_test_suspects(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    search: str = "",
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Rank the test set subscribers flagged by each past run, highest score first."""
    run = Run(spark, data_dir, workspace)
    flagged_df = listings.filter_by_search(
        listings.flagged_suspects(run.input("past_scores").filter(is_test())), search
    )
    profiles_df = run.profiles_of(flagged_df, listings.SHOWN_FEATURES)
    return listings.filter_by_page(
        listings.rank_per_run(
            flagged_df, profiles_df, listings.order_by_score(), page_size
        ),
        page,
    )
