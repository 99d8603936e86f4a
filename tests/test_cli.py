from __future__ import annotations

from pathlib import Path

import pytest

from callsieve import cli
from callsieve.functions.calls import Cell
from callsieve.operators.rules import StrictRule
from callsieve.plans.blacklists import strict_blacklist
from callsieve.sources.formats import CSV


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    original_level = cli.log.level
    yield
    cli.log.setLevel(original_level)


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main([]) == 0
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_jobs == list(cli.find_jobs())
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_options_override_nested_fields_and_keep_codes_as_strings():
    options = cli.job_options(
        strict_blacklist, ["cell.lac=413", "rule.min_calls=5", "as_of=2025-04-02"]
    )
    assert options == {
        "cell": Cell("413", "54312"),
        "rule": StrictRule(min_calls=5),
        "as_of": "2025-04-02",
    }


@pytest.mark.parametrize(
    "assignment", ["colour=red", "rule.colour=red", "rule.min_calls=many", "rule=3"]
)
def test_rejects_invalid_option(assignment):
    with pytest.raises(SystemExit):
        cli.main(["strict_blacklist", "--data", "anywhere", "--set", assignment])


def test_jobs_reuse_upstream_results_from_workspace(spark, awkward_dir, tmp_path):
    common_args = ["--data", awkward_dir, "--workspace", str(tmp_path / "workspace")]
    search_args = [
        "search_blacklist",
        *common_args,
        "--reuse",
        "--set",
        'searches=[["bo_", 1]]',
    ]
    assert cli.main(search_args) == 1
    assert cli.main(["broad_blacklist", *common_args]) == 0
    assert cli.main(["dashboard_kpis", *common_args, "--reuse"]) == 0
    assert (
        cli.main([*search_args, "--output", str(tmp_path / "page"), "--format", "csv"])
        == 0
    )
    schema = "search_text STRING, page INT, rank INT, msisdn STRING, out_calls INT, total INT, pages INT"
    assert CSV.read(spark, schema, str(tmp_path / "page")).collect() == [
        ("bo_", 1, 1, "box", 51, 1, 1)
    ]
