"""Tests for SimHash fingerprints, BK-trees and duplicate groups against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from separatrix.llm import SimHash, jobs
from separatrix.llm.bk_trees import (
    BKForest,
    bucket_masks,
    hamming_distance,
    hamming_links,
)
from separatrix.llm.components import LINKS_TYPE, connected_components
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows_equal
from tests.frames import frame, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_text


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    return int.from_bytes(bits.to_bytes(8), signed=True)


def find_connected_components(fingerprints, ids, radius=3):
    adjacency = (
        hamming_distance(np.array(fingerprints)[:, None], np.array(fingerprints))
        <= radius
    )
    ids = np.array(ids)
    while not np.array_equal(
        ids, ids := np.where(adjacency, ids, ids.max()).min(axis=1)
    ):
        pass
    return ids.tolist()


def make_fingerprint_clusters(n_clusters, cluster_size, flips):
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63, n_clusters).repeat(cluster_size)
    noise = np.bitwise_xor.reduce(1 << rng.integers(64, size=(flips, len(centres))))
    return np.unique(centres ^ noise)


def test_bk_tree_finds_all_matches_and_prunes_most_nodes():
    fingerprints = make_fingerprint_clusters(400, 5, flips=2)
    buckets = np.zeros(len(fingerprints), np.int64)
    visits = np.hstack(
        list(BKForest.build(buckets, fingerprints).visit(buckets, fingerprints, 2))
    )
    matches = visits[:2, visits[2] <= 2].T
    assert (
        sorted(matches.tolist())
        == np.argwhere(
            hamming_distance(fingerprints[:, None], fingerprints) <= 2
        ).tolist()
    )
    assert visits.shape[1] < 0.2 * len(fingerprints) ** 2


@pytest.mark.parametrize(("n_prints", "n_tables"), [(0, 4), (10**8, 10), (10**11, 20)])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(n_prints, n_tables):
    masks = np.array(bucket_masks(n_prints, 3))
    flips = np.bitwise_or.reduce(1 << np.indices((64, 64, 64))).ravel()
    assert len(masks) == n_tables and (flips[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_splitting_shards_preserves_connected_components(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    fingerprints = np.union1d(
        make_fingerprint_clusters(2, 200, flips=4),
        make_fingerprint_clusters(2, 60, flips=3),
    ).tolist()
    df = frame(spark, "fingerprint long", [(value,) for value in fingerprints])
    roots = dict(connected_components(hamming_links(df, 3, shard_rows=30)).collect())
    assert [
        roots.get(value, value) for value in fingerprints
    ] == find_connected_components(fingerprints, fingerprints)
    assert len(set(roots.values())) >= 4 and len(roots) < len(fingerprints) - 4


@pytest.mark.usefixtures("many_partitions")
def test_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5, 5),
    ]
    roots = dict(connected_components(frame(spark, LINKS_TYPE, edges)).collect())
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )


def test_components_merge_across_batches_within_a_partition(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 150))]
    roots = dict(
        connected_components(frame(spark, LINKS_TYPE, edges), run_links=10).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_groups_edge_case_texts_and_duplicates(spark):
    long_text = make_text(0, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        "a b c a b c",
        long_text,
        long_text + " coda",
        *[make_text(1)] * 30,
    ]
    fingerprints = list(map(fingerprint, texts))
    component_ids = find_connected_components(fingerprints, range(len(texts)))
    assert component_ids[:4] == [0] * 4 and component_ids[-32] == component_ids[-31]
    docs = make_documents_df(spark, texts).withColumns(
        {"fingerprint": F.lit(1), "root": F.lit(2)}
    )
    assert sorted(SimHash().groups(docs).collect()) == list(
        zip(range(len(texts)), fingerprints, component_ids)
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    a, b, c, d = (make_text(seed, 2000) for seed in range(4))
    expected = [(1, a, "x"), (1, b, "x"), (None, c, "x"), (7, d, "x"), (8, None, "x")]
    duplicates = [
        (1, a, "x"),
        (1, a, "y"),
        (2, a + " coda", "x"),
        (None, c, "x"),
        (None, d, "x"),
    ]
    docs = frame(
        spark,
        "doc_id long, text string, key string",
        duplicates + expected + [(9, "", "x")],
    )
    deduplicated_df = SimHash().deduplicate(docs)
    # Three shuffles: select the keys to keep, repartition them for the join, and repartition the texts.
    assert get_physical_plan(deduplicated_df).count("Exchange") == 3
    assert Counter(deduplicated_df.collect()) == Counter(expected)


def test_job_matches_brute_force(spark, small_tables):
    docs = small_tables.pandas("documents")
    fingerprints = list(map(fingerprint, docs.text))
    expected = docs[["doc_id"]].assign(
        fingerprint=[f"{value % 2**64:016x}" for value in fingerprints],
        component_id=find_connected_components(fingerprints, docs.doc_id),
    )
    assert_rows_equal(jobs.near_duplicate_groups(spark, small_tables.dir), expected)
