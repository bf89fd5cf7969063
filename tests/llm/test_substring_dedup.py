"""Test substring deduplication against brute force. All texts outside the sample dataset are synthetic."""

import random
import time
from collections import defaultdict

import pyarrow as pa
import pytest

from listing_lake.llm.alignment import SpanAligner
from listing_lake.llm.banding import band_keys, cluster_similar_sets, tune_bands
from listing_lake.llm.paragraphs import ParagraphSplitter
from listing_lake.llm.substring_dedup import SubstringDeduplicator, substring_dedup
from listing_lake.llm.words import TokenizedTexts, build_shingle_sets
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_words, text
from tests.support import assert_rows_equal, collect_dicts, table_rows


def test_tuned_bands_meet_target_recall():
    rows_per_band, num_bands = tune_bands(0.75, 0.99, 64)
    assert (rows_per_band, num_bands) == (4, 13) and 1 - (
        1 - 0.75**rows_per_band
    ) ** num_bands >= 0.99
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.99, 8)


def test_leader_clustering_matches_components_of_all_colliding_pairs():
    texts = [
        replace_random_words(generate_words(n % 5, 40 - n % 3), n % 150, n % 4)
        for n in range(400)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    keys = [
        set(doc_keys)
        for doc_keys in band_keys(shingle_sets, 4, 13).items.reshape(-1, 13).tolist()
    ]
    similar_pairs = corpus.find_similar_pairs(
        {n: corpus.build_shingles(value.split()) for n, value in enumerate(texts)}
    )
    colliding_pairs = [
        (left, right) for left, right in similar_pairs if keys[left] & keys[right]
    ]
    assert len(colliding_pairs) >= 0.99 * len(similar_pairs)
    assert dict(
        enumerate(cluster_similar_sets(shingle_sets, 0.75, 4, 13))
    ) == corpus.find_connected_components(range(len(texts)), colliding_pairs)
    assert cluster_similar_sets(
        build_shingle_sets(pa.array([text(1, 40), text(2, 40)]), 5), 0.75, 4, 13
    ).tolist() == [0, 1]


def test_shared_passage_yields_common_block_at_any_offset():
    rng = random.Random(1)
    for seed in range(200):
        contexts = [
            (
                text(1000 + 4 * seed + n, rng.randrange(40)),
                text(1002 + 4 * seed + n, rng.randrange(40)),
            )
            for n in (0, 1)
        ]
        blocks = ParagraphSplitter().cut(
            pa.array(
                [f"{prefix} {text(seed, 50)} {suffix}" for prefix, suffix in contexts]
            )
        )
        blocks_by_doc = [
            {
                blocks.raw[start:stop]
                for row, start, stop in zip(blocks.rows, blocks.starts, blocks.stops)
                if row == n
            }
            for n in (0, 1)
        ]
        assert blocks_by_doc[0] & blocks_by_doc[1]


def test_removes_duplicates_from_later_documents_and_preserves_other_text(spark):
    passage = generate_words(1, 55)
    paragraph = generate_words(2, 90)
    footer = text(3, 14)
    multiline_passage = " ".join(passage[:20]) + "\n" + " ".join(passage[20:])
    rows = [
        *(
            (
                n,
                f"é {text(10 + n, 30 + n)} {multiline_passage if n % 2 else ' '.join(passage)} {text(50 + n, 45)}",
            )
            for n in range(1, 9)
        ),
        *(
            (
                20 + n,
                f"{text(70 + n, 12)}\n{replace_random_words(paragraph, n, n > 0)}\n{text(80 + n, 12)}",
            )
            for n in range(4)
        ),
        *((30 + n, f"{text(90 + n, 80)}\n{footer}") for n in range(6)),
        *((n, text(4, 20_000)) for n in (40, 40, 41, None)),
        *((n, "spam " * 3000) for n in (42, 43)),
        *enumerate(corpus.EDGE_CASE_TEXTS, 50),
    ]
    cleaned_rows = collect_dicts(
        SubstringDeduplicator().apply(
            corpus.with_conflicting_columns(documents(spark, rows), "removed")
        )
    )
    corpus.assert_extra_columns_preserved(cleaned_rows)
    assert len(cleaned_rows) == len(rows)
    originals = dict(rows)
    results = {row["doc_id"]: row for row in cleaned_rows}
    assert {doc_id for doc_id, row in results.items() if row["removed"]} == {
        *range(2, 9),
        21,
        22,
        23,
        41,
        None,
        43,
    }
    for doc_id, row in results.items():
        remaining = originals[doc_id]
        for span in reversed(row["removed"]):
            remaining = remaining[: span["start"]] + remaining[span["stop"] :]
        assert row["text"] == remaining
        assert row["n_removed_words"] == len(
            corpus.split_words(originals[doc_id])
        ) - len(corpus.split_words(remaining))
    for doc_id in range(2, 9):
        removed_words = set(originals[doc_id].split()) - set(
            results[doc_id]["text"].split()
        )
        assert (
            len(removed_words & set(passage)) >= 32
            and len(removed_words - set(passage)) <= 8
        )
    assert results[21]["text"] == f"{text(71, 12)}\n{text(81, 12)}"
    assert results[41]["text"] == results[43]["text"] == ""


def embed_words_in_text(
    seed: int, words: list[str], words_per_line: int
) -> tuple[str, list[str]]:
    """Embed the words in filler text, mid-line or wrapped across short lines, and return the text and filler words."""
    prefix = generate_words(10_000 + seed, 25 + seed % 37)
    suffix = generate_words(20_000 + seed, 25 + seed % 29)
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )
    return " ".join([*prefix, "\n".join(lines), *suffix]), prefix + suffix


@pytest.mark.parametrize("blocks_in_task", [1024, 1], ids=["in tasks", "by joins"])
def test_removes_near_duplicates_within_and_across_lines(
    spark, monkeypatch, blocks_in_task
):
    monkeypatch.setattr(
        "listing_lake.llm.substring_dedup.MAX_BLOCKS_IN_TASK", blocks_in_task
    )
    # Synthetic variants: the middle word is replaced, deleted or followed by an insertion,
    # and one variant has too many edits to count as a duplicate.
    rows, expected = [], {}
    for n in range(120):
        words = generate_words(500 + n, (60, 51, 120)[n % 3])
        middle = len(words) // 2
        words_per_line = (200, 9)[n % 2]
        replacement = (["changed"], [], [words[middle], "added"], None)[n // 6 % 4]
        if replacement is None:
            variant = [
                word if position % 12 else "changed"
                for position, word in enumerate(words)
            ]
        else:
            variant = words[:middle] + replacement + words[middle + 1 :]
        (first_text, _), (second_text, filler) = embed_words_in_text(
            2 * n, words, 200
        ), embed_words_in_text(2 * n + 1, variant, words_per_line)
        rows += [(2 * n, first_text), (2 * n + 1, second_text)]
        expected |= {
            2 * n: first_text.split(),
            2 * n + 1: second_text.split() if replacement is None else filler,
        }
    cleaned_rows = collect_dicts(SubstringDeduplicator().apply(documents(spark, rows)))
    assert {row["doc_id"]: row["text"].split() for row in cleaned_rows} == expected


def test_finds_near_duplicate_whose_seeds_first_occur_in_other_documents(spark):
    words = generate_words(1, 60)
    excerpt_rows = [
        (n, embed_words_in_text(n, words[10 * n : 10 * n + 20], 200)[0])
        for n in range(5)
    ]
    variant_text, filler = embed_words_in_text(
        6, [*words[:30], "changed", *words[31:]], 9
    )
    rows = [
        *excerpt_rows,
        (5, embed_words_in_text(5, words, 200)[0]),
        (6, variant_text),
    ]
    cleaned_rows = collect_dicts(SubstringDeduplicator().apply(documents(spark, rows)))
    assert {
        row["doc_id"]: row["text"].split() for row in cleaned_rows if row["removed"]
    } == {6: filler}


def test_removes_full_span_of_exact_duplicate(spark):
    rows, expected = [], {}
    for n in range(40):
        words = generate_words(700 + n, 50 + n)
        (first, _), (second, filler) = embed_words_in_text(
            2 * n, words, 200
        ), embed_words_in_text(2 * n + 1, words, (200, 7)[n % 2])
        rows += [(2 * n, first), (2 * n + 1, second)]
        expected[2 * n + 1] = filler
    # The first occurrence of this passage is missing its ending, which is a common phrase.
    words = generate_words(1, 70)
    passages = [words[:64], words, words, *[words[58:]] * 6]
    rows += [
        (100 + n, embed_words_in_text(100 + n, passage, 200)[0])
        for n, passage in enumerate(passages)
    ]
    first, second = (
        embed_words_in_text(101, words, 200)[0].split(),
        embed_words_in_text(102, words, 200)[1],
    )
    expected |= {101: [word for word in first if word not in words[:64]], 102: second}
    cleaned_rows = collect_dicts(SubstringDeduplicator().apply(documents(spark, rows)))
    assert {
        row["doc_id"]: row["text"].split() for row in cleaned_rows if row["removed"]
    } == expected


def test_removes_every_duplicate_when_first_occurrence_is_partial(spark):
    rows, expected = [], {}
    for n in range(0, 120, 3):
        words = generate_words(3000 + n, 50)
        (inline_text, inline_filler), (wrapped_text, wrapped_filler) = (
            embed_words_in_text(n + 2, words, 200),
            embed_words_in_text(500 + n, words, 9),
        )
        rows += [
            (n, embed_words_in_text(n, words[1:-1], 200)[0]),
            (n + 1, " ".join(words)),
            (n + 2, f"{inline_text} {wrapped_text} {inline_text}"),
        ]
        expected[n + 2] = inline_filler + wrapped_filler + inline_filler
    cleaned_rows = collect_dicts(SubstringDeduplicator().apply(documents(spark, rows)))
    assert {
        row["doc_id"]: row["text"].split()
        for row in cleaned_rows
        if row["doc_id"] in expected
    } == expected


def test_block_repeated_within_document_matches_earlier_document_once(spark):
    first_occurrence = (0, 0, 0, 50)
    missing_by_doc = {1: [7], 2: [7], 3: [7, 8]}
    rows = [
        (
            1,
            (n, n, low, low + 50),
            first_occurrence,
            first_occurrence,
            missing_by_doc[n],
        )
        for n in missing_by_doc
        for low in range(0, 1000, 10)
    ]
    span_type = "struct<turn: bigint, owner: bigint, low: int, high: int>"
    schema = f"node bigint, ours {span_type}, first {span_type}, first_equal {span_type}, lacking array<int>"
    hits_df = SubstringDeduplicator._hits(spark.createDataFrame(rows, schema)).filter(
        "theirs.owner <> 0"
    )
    spans_df = hits_df.select(
        "ours.owner",
        "ours.low",
        "ours.high",
        "theirs.owner",
        "theirs.low",
        "theirs.high",
    )
    assert sorted(map(tuple, spans_df.collect())) == [
        (2, 0, 1040, 1, 0, 50),
        (3, 0, 1040, 1, 0, 50),
    ]


def test_near_duplicates_require_banding_and_spans_under_fifty_words_are_kept(
    spark, monkeypatch
):
    rows = []
    for n in range(150):
        words = generate_words(900 + n, (52, 52, 40 + n % 10)[n % 3])
        variant = [*words[:26], "changed", *words[27:]] if n % 3 == 1 else words
        rows += [
            (n, embed_words_in_text(2 * n, words, 200)[0]),
            (1000 + n, embed_words_in_text(2 * n + 1, variant, 9)[0]),
        ]
    # Two different texts share the same doc_id.
    rows += [
        (2000, embed_words_in_text(seed, generate_words(1, 60), 200)[0])
        for seed in (400, 401)
    ]

    def collect_removed_word_counts() -> list[tuple]:
        cleaned_df = (
            SubstringDeduplicator()
            .apply(documents(spark, rows))
            .filter("n_removed_words > 0")
        )
        return sorted(
            map(tuple, cleaned_df.select("doc_id", "n_removed_words").collect())
        )

    assert collect_removed_word_counts() == [
        *((1000 + n, 52) for n in range(150) if n % 3 < 2),
        (2000, 60),
    ]
    empty_components_df = documents(spark, [], "node bigint, component bigint")
    monkeypatch.setattr(
        SubstringDeduplicator, "_components", lambda *_: empty_components_df
    )
    assert collect_removed_word_counts() == [
        *((1000 + n, 52) for n in range(0, 150, 3)),
        (2000, 60),
    ]


def find_duplicate_word_positions(
    words_by_doc: dict[int, list[str]],
) -> tuple[set, set]:
    """Return word positions in 50-word windows that match an earlier text exactly, and those that only match at Jaccard >= 0.75."""
    inverted_index = defaultdict(list)
    shingles_by_doc = {}
    exact_positions = set()
    near_positions = set()
    for doc_id, words in sorted(words_by_doc.items()):
        shingles = shingles_by_doc[doc_id] = [
            hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
        ]
        for start in range(len(shingles) - 45):
            for earlier_id, position in inverted_index.get(shingles[start], ()):
                window = shingles[start : start + 46]
                earlier_window = shingles_by_doc[earlier_id][position : position + 46]
                if (
                    len(earlier_window) == 46
                    and window[-1] in earlier_window
                    and corpus.find_similar_pairs({0: {*window}, 1: {*earlier_window}})
                ):
                    (
                        exact_positions if window == earlier_window else near_positions
                    ).update((doc_id, start + offset) for offset in range(50))
                if window == earlier_window:
                    break
        for position, shingle in enumerate(shingles):
            inverted_index[shingle].append((doc_id, position))
    return exact_positions, near_positions - exact_positions


def test_recall_and_precision_on_sample_data(spark, sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in table_rows(sample, "SELECT doc_id, text FROM documents")
    }
    exact_positions, near_positions = find_duplicate_word_positions(
        {
            doc_id: corpus.split_words(corpus.lowercase_ascii(value))
            for doc_id, value in texts.items()
        }
    )
    removed_positions = {
        (row["doc_id"], position)
        for row in collect_dicts(substring_dedup(spark, sample))
        for span in row["removed"]
        for position in range(
            *(
                len(corpus.split_words(texts[row["doc_id"]][:char_offset]))
                for char_offset in span.values()
            )
        )
    }
    assert (
        exact_positions <= removed_positions
        and len(near_positions & removed_positions) >= 0.9 * len(near_positions) > 0
    )
    assert len(removed_positions - exact_positions - near_positions) <= 0.1 * len(
        removed_positions
    )


def test_aligns_long_repetitive_text_within_time_limit():
    query_shingles, reference_shingles = (
        TokenizedTexts(pa.array([f"{word} {'a b c ' * 100_000}"])).shingles(5)[0]
        for word in ("one", "other")
    )
    start_time = time.process_time()
    assert SpanAligner(46, 5, 0.75).repeats(
        query_shingles, reference_shingles
    ).tolist() == [False] + [True] * (len(query_shingles) - 1)
    assert time.process_time() - start_time < 5


def test_handles_empty_input(spark):
    assert_rows_equal(SubstringDeduplicator().apply(documents(spark, [])), [])
