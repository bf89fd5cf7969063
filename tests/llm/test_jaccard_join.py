import random

import pyarrow as pa
import pytest

from listing_lake.llm import postings, sql
from listing_lake.llm.jaccard_join import JaccardJoin, ngram_jaccard_join
from listing_lake.llm.similar_sets import SimilarSets
from listing_lake.llm.words import build_shingle_sets
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_words, text
from tests.support import assert_rows_equal, collect_dicts


def sets_of(rows):
    return {
        doc_id: corpus.build_shingles(corpus.split_words(corpus.lowercase_ascii(value)))
        for doc_id, value in rows
    }


def test_hashed_shingles_match_unhashed_shingles():
    long_words = [
        "y" * 30 + "a",
        "y" * 30 + "b",
        "abcdefgh" + "12345678",
        "12345678" + "abcdefgh",
        "a",
        "a\0",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ONE",
        "one two three",
        "a b c d e a b c d e a",
        *long_words,
    ]
    hashed_sets = build_shingle_sets(pa.array(texts), 5)
    unhashed_sets = list(sets_of(enumerate(texts)).values())
    assert hashed_sets.sizes().tolist() == [len(shingles) for shingles in unhashed_sets]
    digests = hashed_sets.digests()
    assert [[a == b for a in digests] for b in digests] == [
        [a == b for a in unhashed_sets] for b in unhashed_sets
    ]


def test_components_and_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_SORT", 3000)
    monkeypatch.setattr(postings, "HOT_IN_CORPUS", 20)
    cluster_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    shared_passage = text(3, 70)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ONE",
        *(replace_random_words(cluster_words, seed, seed % 6) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{shared_passage} {text(100 + seed, 4 + seed % 16)}" for seed in range(60)),
        # Boundary case: 30 of 40 shingles meets the Jaccard threshold; 29 of 39 does not.
        *(text(4, length) for length in (34, 44)),
        *(text(5, length) for length in (33, 43)),
        *(
            replace_random_words(generate_words(6, 30_000), seed, 100)
            for seed in range(2)
        ),
    ]
    rows = [((doc_id * 7919) % 1000 - 300, value) for doc_id, value in enumerate(texts)]
    shingle_sets = sets_of(rows)
    similar_pairs = corpus.find_similar_pairs(shingle_sets)
    component_ids = corpus.find_connected_components(shingle_sets, similar_pairs)
    join = JaccardJoin(documents(spark, rows))
    assert_rows_equal(
        join.components(),
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )

    canonical_ids = {
        a: min(
            b
            for b in shingle_sets
            if b == a or shingle_sets[b] == shingle_sets[a] != set()
        )
        for a in shingle_sets
    }
    assert_rows_equal(join.membership(), canonical_ids.items())
    assert_rows_equal(
        join.pairs(),
        [
            (a, b, *sizes)
            for (a, b), sizes in similar_pairs.items()
            if canonical_ids[a] == a and canonical_ids[b] == b
        ],
    )


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    counts, original_verify = [], SimilarSets.verify
    monkeypatch.setattr(
        SimilarSets,
        "verify",
        lambda self, pairs: counts.append(pairs.count())
        or original_verify(self, pairs),
    )
    return counts


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, verified):
    rows = [
        (doc_id, replace_random_words(generate_words(1, 200), doc_id, 1))
        for doc_id in range(600)
    ]
    assert {
        row["component_id"]
        for row in collect_dicts(JaccardJoin(documents(spark, rows)).components())
    } == {0}
    assert sum(verified) < 10 * len(rows)


def test_variants_just_below_threshold_avoid_all_pairs_verification(spark, verified):
    base_words = generate_words(1, 150)
    rng = random.Random(1)

    def make_variant() -> str:
        # All variants draw from the same misspellings, so no shingle is unique to one variant.
        typo_positions = rng.sample(range(4, 146, 5), 5)
        return " ".join(
            word + "x" * (position in typo_positions)
            for position, word in enumerate(base_words)
        )

    rows = [(doc_id, make_variant()) for doc_id in range(400)]
    shingle_sets = sets_of(rows)
    component_ids = corpus.find_connected_components(
        shingle_sets, corpus.find_similar_pairs(shingle_sets)
    )
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert_rows_equal(
        components_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )
    assert sum(verified) < 15 * len(rows)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    duplicate_text = text(1, 40)
    null_id_text = text(2, 40)
    rows = [
        (None, duplicate_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (9, duplicate_text),
        (9, text(3, 40)),
        (None, null_id_text),
        (3, None),
        (4, None),
    ]
    join = JaccardJoin(corpus.with_conflicting_columns(documents(spark, rows)))
    expected = [
        (None, 36, 7),
        (7, 36, 7),
        (7, 36, 7),
        (9, 36, 7),
        (9, 36, 9),
        (None, 36, None),
        (3, 0, 3),
        (4, 0, 4),
    ]
    assert_rows_equal(join.components(), expected)
    deduplicated_rows = collect_dicts(join.deduplicated())
    corpus.assert_extra_columns_preserved(deduplicated_rows)
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=repr
    ) == sorted([rows[1], *rows[4:]], key=repr)


def test_handles_empty_input(spark):
    assert_rows_equal(JaccardJoin(documents(spark, [])).components(), [])


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        SimilarSets(spark.range(0), threshold=0, fragments=1)


def test_query_matches_reference_sql(spark, tiny):
    corpus.assert_matches_sql(
        ngram_jaccard_join(spark, tiny), tiny, sql.JACCARD_COMPONENTS
    )
