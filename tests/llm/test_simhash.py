import random
import re

import numpy as np
import pytest
import xxhash

from cofferlake.llm import texts
from cofferlake.llm.queries import simhash_groups
from cofferlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_hamming_edges,
)
from cofferlake.operators.frames import literal_table
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    make_prose,
    read_table_records,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def brute_force_near_pairs(fingerprints, radius):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()


@pytest.mark.parametrize("chunk_chars", [1, 20, texts.CHUNK_CHARS])
@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "Éa\x0bB\xa0c",
        "a b c",
        "a b a b a b\x1cc",
        make_prose(200, 0),
    ],
)
def test_fingerprint_matches_reference_for_any_chunk_size(
    monkeypatch, chunk_chars, text
):
    monkeypatch.setattr(texts, "CHUNK_CHARS", chunk_chars)
    assert fingerprint(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("radius", "segments"), [(0, None), (2, 1), (2, 5), (3, 3), (2, 16)]
)
def test_tiled_search_finds_same_components_as_brute_force(spark, radius, segments):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(100)]]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()

    edges_df = find_hamming_edges(
        literal_table(spark, zip(fingerprints), "fingerprint bigint"),
        radius,
        tile_rows=16,
        segments=segments,
    )
    expected = reference_connected_components(
        fingerprints,
        [
            (fingerprints[left], fingerprints[right])
            for left, right in brute_force_near_pairs(fingerprints, radius)
        ],
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == expected
    assert "Cartesian" not in get_physical_plan(
        edges_df
    ) and "NestedLoop" not in get_physical_plan(edges_df)


def test_document_groups_match_brute_force(spark, medium_extracts):
    fingerprints = [
        fingerprint(doc["text"]) % 2**64
        for doc in read_table_records(medium_extracts, "documents")
    ]
    component_ids = reference_connected_components(
        range(len(fingerprints)), brute_force_near_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert collect_rows(simhash_groups(spark, medium_extracts)) == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, nothing_fits_broadcast
):
    long_text = make_prose(200_000, 1)
    short_text = make_prose(50, 2)
    rows = [
        (None, long_text),
        (7, f"{long_text} more"),
        (3, None),
        (2, " "),
        (5, make_prose(50, 3)),
        (None, "alone"),
    ]
    rows += [(5, short_text)] * 300
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )

    groups = set(
        collect_rows(find_near_duplicate_groups(docs), "doc_id", "component_id")
    )
    assert groups == {(2, 2), (3, 2), (5, 5), (7, 7), (None, 7), (None, None)}
    deduplicated_rows = (
        drop_near_duplicates(with_clashing_columns(docs)).drop("text").collect()
    )
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 2, 5, 5, 7]
    assert_clashing_columns_kept(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
