"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and multi-index hashing (Norouzi et al., CVPR 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from callsieve.llm.blocks import apply_block_udf, text_bytes
from callsieve.llm.rows import (
    DOCUMENT_KEYS,
    ROW_COLUMN,
    document_key_columns,
    named,
    pack_rows,
    unpack_rows,
)
from callsieve.operators.graph import connected_components
from callsieve.operators.joins import salted_lookup
from callsieve.sources.scratch import scratch_table

BUCKET_SIZE = 256

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEYS = ["open_bit", "key"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text with too few words forms a single shingle; null or blank text hashes to zero.
    """

    def hash_block(block: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [_simhash(value, shingle_words) for value in block["text"].to_pylist()],
            pa.int64(),
        )

    return apply_block_udf(hash_block, "long", text=text_bytes(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and ``is_first`` flags that document. Fingerprints are deduplicated before the search,
    so exact duplicates add no search cost.

    Null and blank texts have fingerprint zero and are grouped together. Long texts are not truncated. Duplicate
    rows get the same result. Null ids sort last, so ``component_id`` is null only if all ids in the group are.
    Empty input returns no rows, and other columns are ignored.
    """
    fingerprint_columns = named(
        **document_key_columns(), fingerprint=fingerprint(col("text"), shingle_words)
    )
    fingerprints_df = scratch_table(documents.select("doc_id", *fingerprint_columns))
    distinct_df = scratch_table(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEYS, "doc_id")).alias("first")
        )
    )
    components_df = connected_components(
        build_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Force sort-merge joins: both sides grow with the corpus and are far larger in memory than on disk.
    linked_df = distinct_df.join(components_df.hint("merge"), "fingerprint")
    leaders_df = scratch_table(
        linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    members_df = salted_lookup(
        components_df, leaders_df.hint("merge"), "component", spread_by="fingerprint"
    )
    with_leader_df = distinct_df.join(members_df.hint("merge"), "fingerprint", "left")
    canonical_df = with_leader_df.select(
        "fingerprint", coalesce("leader", "first").alias("first")
    ).hint("merge")
    return salted_lookup(
        fingerprints_df, canonical_df, "fingerprint", spread_by="doc"
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        expr("doc = first.doc AND text_hash = first.text_hash").alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`near_duplicate_groups`.

    Exactly one row is kept per group, including for duplicate rows and the group of null and blank texts.
    """
    canonical_df = near_duplicate_groups(documents, shingle_words, max_distance).filter(
        "is_first"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEYS).orderBy("row_hash")
    )
    packed_df = pack_rows(documents, **document_key_columns()).withColumn(
        "row_hash", xxhash64(col(ROW_COLUMN).cast("string"))
    )
    deduped_df = packed_df.withColumn("copy", row_number).filter("copy = 1")
    canonical_keys_df = canonical_df.select(
        document_key_columns()["doc"].alias("doc"), "text_hash"
    ).distinct()
    return unpack_rows(
        deduped_df.join(canonical_keys_df.hint("merge"), DOCUMENT_KEYS, "left_semi")
    )


def build_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build edges ``(a, b)`` over distinct fingerprints with the same connectivity as all pairs within the distance.

    If two fingerprints are within the distance, one of their halves is within half of it. Each half is therefore
    used as a hash table key. Every fingerprint probes a small Hamming ball around its key, and the candidates are
    verified on all bits. Buckets larger than ``bucket_size`` are recursively re-indexed on the remaining bits
    instead of being scanned. This caps the candidates per probe at ``bucket_size`` without losing any links.

    Probes and buckets always use a sort-merge join. Spark estimates the probes to be no larger than the input
    fingerprints, although there are dozens of times as many, and would otherwise broadcast them.
    """
    probes_df = fingerprints_df.selectExpr(
        "fingerprint", "0 AS open_bit", "0L AS key", "0 AS flipped"
    )
    match_dfs, width = [], _BITS
    while not match_dfs or not probes_df.isEmpty():
        width //= 2
        buckets_df = _collect_buckets(
            _probe_halves(
                probes_df.filter("flipped = 0"), width, max_distance, radius=0
            ),
            bucket_size,
        )
        match_condition = f"bit_count(other ^ fingerprint) <= {max_distance} AND (flipped > 0 OR other < fingerprint)"
        probe_results_df = scratch_table(
            _probe_halves(probes_df, width, max_distance, radius=max_distance // 2)
            .join(buckets_df.hint("merge"), _BUCKET_KEYS)
            .withColumn("members", expr(f"filter(members, other -> {match_condition})"))
            .filter("members IS NULL OR size(members) > 0")
        )
        match_dfs.append(
            probe_results_df.filter("members IS NOT NULL").select(
                "fingerprint", "members"
            )
        )
        probes_df = probe_results_df.filter("members IS NULL").drop("members")
    return reduce(DataFrame.unionByName, match_dfs).mapInArrow(
        _spanning_edges, "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ]
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, _BITS)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _probe_halves(
    probes_df: DataFrame, width: int, max_distance: int, radius: int
) -> DataFrame:
    """Extend each probe's key with either half of its unindexed bits, flipping up to ``radius`` of them.

    With a remaining distance budget of ``d``, either the lower half differs in at most ``d // 2`` bits or the
    upper half in at most ``(d - 1) // 2``. Matches within a bucket are symmetric, so members skip keys above their own.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]
    return (
        probes_df.withColumn("half", explode(lit([0, 1])))
        .withColumn(
            "segment",
            expr(
                f"shiftright(fingerprint, open_bit + half * {width}) & {2**width - 1}L"
            ),
        )
        .withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
        .filter(f"2 * bit_count(flip) + half + flipped <= {max_distance}")
        .filter("flipped > 0 OR (segment ^ flip) <= segment")
        .selectExpr(
            "fingerprint",
            f"key | shiftleft(segment ^ flip, open_bit + half * {width}) AS key",
            f"open_bit + (1 - half) * {width} AS open_bit",
            "flipped + bit_count(flip) AS flipped",
        )
    )


def _collect_buckets(entries_df: DataFrame, bucket_size: int) -> DataFrame:
    """Collect each bucket's ``members``. Oversized buckets are only counted and get null ``members``."""
    oversized_df = (
        entries_df.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > bucket_size)
        .drop("count")
    )
    oversized_df = scratch_table(oversized_df)
    grouped = entries_df.join(oversized_df, _BUCKET_KEYS, "left_anti").groupBy(
        *_BUCKET_KEYS
    )
    members_df = grouped.agg(collect_list("fingerprint").alias("members"))
    return members_df.unionByName(oversized_df, allowMissingColumns=True)


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's matches to one edge per fingerprint using union-find, preserving connectivity."""
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        nodes, endpoints = np.unique(
            np.append(sources, batch["members"].flatten().to_numpy()),
            return_inverse=True,
        )
        (a, b), root = np.split(endpoints, 2), np.arange(len(nodes))
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"a": nodes, "b": nodes[root]})
