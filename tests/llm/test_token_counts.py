from __future__ import annotations

import numpy as np
import pytest

from callsieve.llm.token_counts import count_tokens, read_token_files
from callsieve.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SEPARATOR = 0x0101

# When these two IDs are adjacent, the bytes spanning their boundary match the separator.
TOKENS = [0x0100, 0x0001]

FILES = {
    "mixed 100%.bin": np.random.default_rng(2)
    .choice([SEPARATOR, *TOKENS], 500, p=[0.1, 0.45, 0.45])
    .tolist(),
    "long.bin": [SEPARATOR, *TOKENS * 300, SEPARATOR, SEPARATOR],
    "unterminated.bin": TOKENS * 7,
    "empty.bin": [],
}


def expected_token_counts(file_name, token_ids):
    start = doc_index = 0
    for offset, token in enumerate(token_ids):
        if token == SEPARATOR:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


def collect_token_counts(files_df, *args):
    return [
        (path.rpartition("/")[2], *rest)
        for path, *rest in count_tokens(files_df, SEPARATOR, *args).collect()
    ]


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 10_000)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    for name, ids in FILES.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    expected = [
        row for name, ids in FILES.items() for row in expected_token_counts(name, ids)
    ]
    assert_same_rows(
        collect_token_counts(
            read_token_files(spark, str(tmp_path)), id_type, block_tokens
        ),
        expected,
    )


def test_reads_filesystem_accessible_only_through_spark(spark, tmp_path):
    for name, ids in FILES.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    # Configure a ViewFS mount table under a test-only URI scheme.
    mount_conf = {
        "fs.vault.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        "fs.viewfs.mounttable.store.link./tokens": tmp_path.as_uri(),
    }
    session = spark.newSession()
    for name, value in mount_conf.items():
        session.conf.set(name, value)
    files_df = read_token_files(session, "vault://store/tokens")
    expected = [
        row for name, ids in FILES.items() for row in expected_token_counts(name, ids)
    ]
    assert_same_rows(collect_token_counts(files_df.union(files_df), "<u2", 7), expected)


def test_handles_empty_file_list_and_duplicate_or_null_entries(spark, tmp_path):
    assert collect_token_counts(read_token_files(spark, str(tmp_path))) == []
    path = str(tmp_path / "a.bin")
    np.array([5, SEPARATOR], "<u2").tofile(path)
    files_df = create_small_df(
        spark,
        [(path, 4), (path, 4), (None, 4), (path, None)],
        "path string, length long",
    )
    assert collect_token_counts(
        with_conflicting_columns(files_df, "size", "first", "content")
    ) == [("a.bin", 0, 0, 1, True)]


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(read_token_files(spark, str(tmp_path)), SEPARATOR)
    with pytest.raises(ValueError, match="cannot be 70000"):
        count_tokens(read_token_files(spark, str(tmp_path)), 70_000)
