"""Near-duplicate classes match a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from keelwatch.llm.dart_minhash import NO_DART, WeightedSets, compute_signatures
from keelwatch.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal


def brute_force_near_dedup(rows, threshold=0.8):
    texts = [text or "" for _, text in rows]
    tokenized = [text.lower().encode().split() for text in texts]
    shingles = [
        Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in tokenized
    ]
    classes = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = sum(
            min(shingles[i][key], shingles[j][key])
            for key in shingles[i].keys() & shingles[j].keys()
        )
        is_similar = (
            overlap
            and overlap / (shingles[i].total() + shingles[j].total() - overlap)
            >= threshold
        )
        if is_similar or texts[i] == texts[j]:
            merged = classes[i] | classes[j]
            classes = [
                merged if n in merged else members for n, members in enumerate(classes)
            ]
    for n, members in enumerate(classes):
        representative = min(
            members,
            key=lambda member: (rows[member][0] is None, rows[member][0], member),
        )
        yield rows[n][0], rows[representative][0], len(members), n == representative


def assert_matches_brute_force(spark, rows, similarity=SimilarityConfig(), **options):
    result_df = near_duplicate_classes(documents(spark, rows), similarity, **options)
    assert_rows_equal(
        result_df.drop("row_key"), brute_force_near_dedup(rows, similarity.threshold)
    )


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    phrase = generate_text(3, 10) + " "
    rows = [
        (1, " ".join(words_a)),
        (2, "\n".join(words_a[:84]).upper()),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:83])),
    ]
    rows += [(5, phrase * 20), (6, phrase * 18), (7, phrase * 5)]
    result_df = near_duplicate_classes(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "class_id"),
        [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)],
    )


def test_edge_case_rows(spark):
    rows = [
        (1, replace_random_words(generate_text(-2, 30_000), 1, 100)),
        (2, "Two words"),
        (3, "two  WORDS"),
        (None, "no id at all"),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows())


def test_transitive_chains_and_sparse_clusters_with_small_tiles(spark):
    words = generate_text(0, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    variants = [
        replace_random_words(generate_text(1, 150), n, 1 + n % 4) for n in range(80)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 80)} {generate_text(100 + n // 2, 14)} {n}"
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(chain + variants + shared_prefix_texts + variants[:1] * 80)),
        tile_bytes=20_000,
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


@pytest.mark.parametrize("n_elements", [1, 7, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    weights = rng.uniform(0.05, 3, size=(2, n_elements))
    elements = np.tile(rng.integers(1 << 63, size=n_elements, dtype=np.uint64), 2)
    sig_a, sig_b, sig_empty = compute_signatures(
        WeightedSets(3, np.repeat([0, 1], n_elements), elements, weights.ravel()), 4096
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (sig_a != NO_DART).all() and (sig_empty == NO_DART).all()
