"""DuckDB SQL equivalents of the serving jobs. Page queries omit the ``detected_at`` column."""

from callsieve.plans.blacklists_sql import STRICT_BLACKLIST
from callsieve.plans.listings_sql import CALL_VOLUME_ORDER
from callsieve.plans.profiles_sql import (
    SUBSCRIBER_FEATURES,
    SUSPECTS,
    rounded_ratio_sql,
)

PUBLISH_BLACKLIST_TO_DATABASE = SUSPECTS


def _build_page_query(
    request_no: int,
    list_name: str,
    order_by: str,
    predicate: str,
    page: int,
    page_size: int,
) -> str:
    return f"""(
SELECT {request_no} AS request_no, '{list_name}' AS list_name, row_number() OVER (ORDER BY {order_by}, {CALL_VOLUME_ORDER}) AS rank,
    msisdn, coalesce(COLUMNS(* EXCLUDE msisdn), 0), count(*) OVER () AS total,
    (count(*) OVER () + {page_size - 1}) // {page_size} AS pages, (SELECT count(*) FROM {list_name}_list) AS suspects
FROM {list_name}_list WHERE {predicate} QUALIFY (rank + {page_size - 1}) // {page_size} = {page}
)"""


_DIVERSITY_MINUS_DURATION_ORDER = (
    "out_diversity::DECIMAL(18, 2) - out_avg_duration::DECIMAL(18, 2) DESC NULLS FIRST"
)

SERVE_STORED_BLACKLIST = f"""
WITH strict_list AS ({STRICT_BLACKLIST}), broad_list AS ({SUSPECTS} AND out_calls >= 30)
SELECT * EXCLUDE (subscribers), {rounded_ratio_sql("100 * suspects", "subscribers", decimals=4)} AS fraud_rate_pct
FROM (
    {_build_page_query(1, "strict", "out_calls DESC", "true", 1, 20)}
    UNION ALL {_build_page_query(2, "strict", "out_avg_duration NULLS LAST", "true", 2, 10)}
    UNION ALL {_build_page_query(3, "broad", "out_diversity DESC NULLS FIRST", "true", 1, 50)}
    UNION ALL {_build_page_query(4, "broad", _DIVERSITY_MINUS_DURATION_ORDER, "msisdn LIKE '%4%7%'", 1, 25)}
), (SELECT count(*) AS subscribers FROM ({SUBSCRIBER_FEATURES}))
"""
