from __future__ import annotations

import numpy as np

from callsieve.llm import __main__ as command_line
from callsieve.llm.jobs import END_OF_TEXT


def test_runs_job_by_name_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    (tmp_path / "tokens").mkdir()
    np.array([7, 8, END_OF_TEXT, 9, END_OF_TEXT], "<u2").tofile(
        tmp_path / "tokens" / "a.bin"
    )
    command_line.main(
        [
            "flat_file_token_counts",
            "--data",
            f"{tmp_path}/tokens",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/counts")
        .select("document", "n_tokens")
        .collect()
    ) == {0: 2, 1: 1}
