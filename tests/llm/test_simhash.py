"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from splitbook.llm.queries import near_duplicate_groups
from splitbook.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    simhash,
    simhash_groups,
    find_spanning_edges,
    find_viable_chains,
)
from splitbook.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_documents_df, generate_text
from tests.support import data_folder, rows_of


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = {}
    for root in sorted(fingerprints):
        queue = [] if root in groups else [root]
        groups.setdefault(root, root)
        for node in queue:
            for other, value in fingerprints.items():
                if (
                    other not in groups
                    and (fingerprints[node] ^ value).bit_count() <= max_distance
                ):
                    groups[other] = root
                    queue.append(other)
    return groups


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_of_edge_case_and_long_texts(spark, length):
    sparse_text = "a" + " " * 200_000 + "b" * 200_000 + " c"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "x y " * 50,
        sparse_text,
        generate_text(random.Random(1), 40_000),
    ]
    actual = dict(
        make_documents_df(spark, texts)
        .select("doc_id", simhash("text", length))
        .collect()
    )
    assert actual == {
        n: signed(reference_fingerprint(text, length)) for n, text in enumerate(texts)
    }


def test_chain_filter_keeps_all_near_pairs_and_prunes_most_distant_pairs():
    block_masks = np.array([0xFFFF << shift for shift in range(0, 64, 16)], np.uint64)

    def find_candidates(diffs, start):
        return set(
            find_viable_chains(
                diffs, np.full(len(diffs), start), block_masks, 3
            ).tolist()
        )

    subsets = (bits for size in range(4) for bits in combinations(range(64), size))
    near_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    )
    assert len(
        set.union(*(find_candidates(near_diffs, start) for start in range(4)))
    ) == len(near_diffs)
    same_key_diffs = (
        np.random.default_rng(1).integers(1 << 40, size=10_000, dtype=np.uint64) << 24
    )
    assert len(find_candidates(same_key_diffs, 0)) < 5


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 1024), (3, 1024), (3, 8), (6, 40)]
)
def test_groups_match_brute_force(spark, distance, tile_rows):
    rng = random.Random(distance)
    values = [0, 1, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):
        values.append(
            flip_random_bits(
                rng, rng.choice(values[-70:]), rng.randint(0, distance + 2)
            )
        )
    values += [flip_random_bits(rng, values[5], 6, range(30, 50)) for _ in range(200)]
    rng.shuffle(values)
    fingerprints = make_df(
        spark, enumerate(map(signed, values)), "id long, fingerprint long"
    )
    actual = group_fingerprints(fingerprints, distance, tile_rows).select(
        "id", "component_id"
    )
    assert dict(actual.collect()) == reference_groups(dict(enumerate(values)), distance)


def test_dense_cluster_edge_count_is_linear_in_cluster_size(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert (
        1023 <= find_spanning_edges(cluster_df, 3, tile_rows=1024).count() <= 8 * 1024
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 50)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (9, text.replace("a", "A")),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(8, None), (6, " "), (None, other_text), (None, "nameless")]
    docs = make_df(spark, rows, "doc_id long, text string").selectExpr(
        "*",
        "1 as fingerprint",
        "2 as component_id",
        "3 as _place",
        "4 as _ID",
        "5 as `a.b`",
    )
    expected_groups = [
        (7, 3),
        (3, 3),
        (9, 3),
        (5, 5),
        (5, 5),
        (8, 6),
        (6, 6),
        (None, 5),
        (None, None),
    ]
    actual_groups = rows_of(simhash_groups(docs), "doc_id", "component_id")
    assert sorted(actual_groups.elements(), key=str) == sorted(expected_groups, key=str)
    expected_rows = [(3, f"{text} more"), (5, other_text), (6, " ")]
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (*row, 1, 2, 3, 4, 5) for row in expected_rows
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_provided_dataset(spark):
    data_dir = data_folder("sf0.01")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in reference_groups(fingerprints, 3).items()
    ]
    assert sorted(near_duplicate_groups(spark, data_dir).collect()) == sorted(expected)
