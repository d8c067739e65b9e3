"""Tests for SimHash fingerprints, the popcount grid join and near-duplicate grouping."""

from random import Random

import pytest

from scorelake.llm.popcount_join import embed_fingerprint, link_fingerprints
from scorelake.llm.queries import near_duplicates
from scorelake.llm.simhash import drop_near_duplicates, group_near_duplicates
from scorelake.operators.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_prose,
    sample_rows,
)
from tests.support import create_df, sample_dir

ORIGINAL_TEXT = generate_prose(1, 1500)
DOCS = [
    *((i, ORIGINAL_TEXT) for i in range(10, 30)),
    *((i, f"{ORIGINAL_TEXT} Edition {i}") for i in range(5, 10)),
    (30, "Two words"),
    (31, "two\tWORDS "),
    *edge_case_rows(),
]


def reference_groups(docs):
    doc_fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in docs]
    rows = []
    for component in brute_force.connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, fingerprint, component_id) for doc_id, fingerprint in members]
    return rows


def test_embedding_encodes_segment_popcounts_in_unary(spark):
    fingerprints_df = create_df(spark, "fingerprint long", (0x8A_E0,), (-1,))
    assert to_sorted_tuples(
        fingerprints_df.select(embed_fingerprint("fingerprint", 4))
    ) == [(-1,), (0x13_70,)]


@pytest.mark.parametrize(("distance", "segment_bits"), [(3, 2), (5, 8)])
def test_grid_join_connected_components_match_brute_force(
    spark, distance, segment_bits
):
    rng = Random(distance)

    def flip_random_bits(fingerprint, positions):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(1, distance + 2))
        )

    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        fingerprints.append(flip_random_bits(rng.choice(fingerprints), range(64)))
    fingerprints += [
        flip_random_bits(fingerprints[0], range(0, 64, 4)) for _ in range(300)
    ]
    signed_fingerprints = [fingerprint - 2**63 for fingerprint in set(fingerprints)]
    fingerprints_df = create_df(spark, "fingerprint long", *zip(signed_fingerprints))
    options = {"max_distance": distance, "segment_bits": segment_bits, "block_size": 20}
    with ScratchDir(spark) as scratch:
        edges = link_fingerprints(fingerprints_df, scratch, **options).collect()

    components = {
        fingerprint: frozenset([fingerprint]) for fingerprint in signed_fingerprints
    }
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    assert set(components.values()) == brute_force.connected_components(
        signed_fingerprints, distance
    )


def test_near_duplicate_groups_match_brute_force(spark):
    results = group_near_duplicates(documents(spark, DOCS)).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in results
    ]
    assert to_sorted_tuples(unsigned_rows) == to_sorted_tuples(reference_groups(DOCS))


def test_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [5, 30, 901, 904, 905, 906, 907, 908, 909, 909, None, -(2**63)]
    rows = to_sorted_tuples(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        to_sorted_tuples(docs_df)
    )
    assert to_sorted_tuples([row[:1] for row in rows]) == to_sorted_tuples(
        list(zip(expected_ids))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_report_matches_brute_force(spark):
    reference_rows = reference_groups(sample_rows("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert to_sorted_tuples(
        near_duplicates(spark, sample_dir("sf0.001"))
    ) == to_sorted_tuples(expected)
