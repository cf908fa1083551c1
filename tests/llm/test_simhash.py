"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starmill.llm import jobs
from starmill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    lowercase_ascii,
    conflicting_columns_preserved,
    generate_text,
    read_rows,
    split_on_whitespace,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def compute_reference_fingerprint(text, shingle_size=3):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, radius):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``radius``."""
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in components[
            left
        ]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark, size):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 70_000)]
    fingerprints_df = create_texts_df(spark, texts).select(
        "doc_id", simhash("text", size)
    )
    assert [value % 2**64 for _, value in to_sorted_tuples(fingerprints_df)] == [
        compute_reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_some_mask(radius):
    coarse_masks = covering_masks(radius)
    for fixed_bits, masks in [
        (0, coarse_masks),
        (coarse_masks[0], covering_masks(radius, coarse_masks[0])),
    ]:
        free_bits = [
            1 << position for position in range(64) if not fixed_bits >> position & 1
        ]
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 512), (2, 4), (3, 60)])
def test_clusters_match_reference_with_skewed_buckets_and_long_chains(
    spark, as_if_large, radius, bucket_limit
):
    rng = random.Random(7)
    values, chain_value = {rng.getrandbits(64) for _ in range(50)}, rng.getrandbits(64)
    for _ in range(80):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
        )
        values.add(chain_value)
    values |= {
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(7)))
        for _ in range(500)
    }
    values = [value - 2**63 for value in values]
    fingerprints_df = create_df(
        spark, [(value,) for value in values * 2], "fingerprint bigint"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, radius, bucket_limit)
    cluster_ids = dict(clusters_df.collect())
    actual = {
        frozenset(value for value in cluster_ids if cluster_ids[value] == cluster_id)
        for cluster_id in set(cluster_ids.values())
    }
    assert actual == {
        component
        for component in compute_reference_components(values, radius).values()
        if len(component) > 1
    }


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = compute_reference_components(fingerprints.values(), 2)
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(
        jobs.group_near_duplicates(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_keeps_one_row_per_group_with_nulls_and_duplicates(spark, as_if_large):
    long_text = generate_text(1, 5000)
    repeated_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (9, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        (7, None),
        (8, " "),
        (5, repeated_text),
        (5, repeated_text),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        *((doc_id, repeated_text) for doc_id in range(20, 40)),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "fingerprint"
    )
    component_sizes_df = (
        find_near_duplicate_groups(documents_df).groupBy("component_id").count()
    )
    assert to_sorted_tuples(component_sizes_df) == [(None, 2), (4, 3), (5, 22), (7, 2)]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and conflicting_columns_preserved(deduplicated_df.collect())
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (4,),
        (5,),
        (7,),
    ]


def test_texts_are_shuffled_once(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(create_texts_df(spark, ["a", "b"]))
    plan_nodes = spark._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    ).split("\n\n")
    assert sum(") Exchange" in node and "row#" in node for node in plan_nodes) == 1
