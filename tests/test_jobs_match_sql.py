"""Compare each job's output with its reference SQL query, where one exists."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from callsieve.cli import find_jobs
from tests.builders import CLUSTER_LIKE_CONF, settings
from tests.comparison import assert_matches_sql


def _collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, job in find_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module) and hasattr(
            importlib.import_module(sql_module), name.upper()
        ):
            statements[name] = getattr(
                importlib.import_module(sql_module), name.upper()
            )
    return statements


JOBS = find_jobs()
STATEMENTS = _collect_sql_statements()

CASES = [
    (dataset, name)
    for dataset in ("sample_dir", "awkward_dir", "empty_dir")
    for name in STATEMENTS
]


@pytest.fixture(scope="module")
def outcomes_on(spark, request) -> Callable[[str], dict[str, Future]]:
    """Check the selected jobs once per dataset. Small jobs spend most of their time waiting, so run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes_on" in item.fixturenames
    ]

    def check_job(name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir).drop("detected_at"), data_dir, STATEMENTS[name]
        )

    @cache
    def run_checks(dataset: str) -> dict[str, Future]:
        data_dir = request.getfixturevalue(dataset)
        job_names = [case["name"] for case in cases if case["tables"] == dataset]
        with settings(
            spark, CLUSTER_LIKE_CONF if dataset == "awkward_dir" else {}
        ), ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(check_job, name, data_dir) for name in job_names}

    return run_checks


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(outcomes_on, tables, name):
    outcomes_on(tables)[name].result()
