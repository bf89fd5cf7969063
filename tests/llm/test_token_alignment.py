"""Test token alignment against whole-text tokenization and a pure Python reference. Edge-case texts are synthetic."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from listing_lake.llm.token_alignment import (
    TokenAligner,
    score_links,
    find_shared_boundaries,
    summarise_alignment,
    token_alignment,
)
from listing_lake.llm.vocabularies import (
    SpacePrefixedTexts,
    Vocabulary,
    byte_level,
    sentence_pieces,
)
from listing_lake.operators import joins
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_dicts, table_rows

ARRAY_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
ODD_TEXTS = (
    *corpus.EDGE_CASE_TEXTS,
    "a▁b",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    " a  b ",
    "it's \0 12345",
    "=" * 999,
)


def files() -> tuple[Path, Path]:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return tokenizer_dir / "byte_bpe_50k.json", tokenizer_dir / "piece_bpe_32k.model"


@cache
def plain_tokenizers():
    a_tokenizer = tokenizers.Tokenizer.from_file(str(files()[0]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(model_file=str(files()[1]))


@pytest.fixture(scope="module")
def aligner():
    return TokenAligner.from_files(*files())


def compute_expected_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a_tokenizer, b_tokenizer = plain_tokenizers()
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    a_ids = encoded.ids
    pieces = [
        (b_tokenizer.is_byte(token_id), b_tokenizer.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (encoded.tokens, b_bytes)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[x] : a_ends[y]], b_ids[b_ends[x] : b_ends[y]])
        for x, y in zip(boundaries, boundaries[1:])
    ]


def compute_expected_arrays(text: str | None) -> tuple[list[int], ...]:
    sides = [
        [group[side] for group in compute_expected_groups(text)] for side in (0, 1)
    ]
    return *([token_id for ids in side for token_id in ids] for side in sides), *(
        [*map(len, side)] for side in sides
    )


def compute_expected_metrics(rows: list[tuple]) -> list[tuple]:
    doc_groups = [compute_expected_groups(text) for _, text in rows]
    doc_links = [
        [pair for group in groups for pair in product(*group)] for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    metrics = []
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            map(counts.get, links)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        metrics.append(
            (doc_id, *token_counts, len(groups), len(links), *scores, digest)
        )
    return metrics


@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_shared_boundaries_match_set_intersection(a, b):
    a_ends, b_ends = (np.array([0, *sorted(ends), 100]) for ends in (a, b))
    a_indices, b_indices = find_shared_boundaries(
        a_ends, b_ends, np.array([0, len(a) + 1])
    )
    assert (
        a_ends[a_indices].tolist()
        == b_ends[b_indices].tolist()
        == [0, *sorted(a & b), 100]
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text("  \n\t\xa0\x85 　as'1.é日😀") | st.text() | st.none(), max_size=8
    )
)
def test_encoding_distinct_words_equals_encoding_whole_texts(aligner, texts):
    actual = aligner.align_batch(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        compute_expected_arrays(text) for text in texts
    ]


def test_vocabulary_with_multiword_tokens_encodes_whole_texts(aligner):
    assert (
        byte_level(aligner.a_definition).keeps_words_apart
        and sentence_pieces(aligner.b_model).keeps_words_apart
    )
    assert not Vocabulary(None, [b" of", b" of the"]).keeps_words_apart
    assert SpacePrefixedTexts(pa.array(["of the", None]), by_words=False).distinct == [
        " of the"
    ]


def test_alignment_preserves_input_columns(spark, aligner):
    rows = list(enumerate(ODD_TEXTS))
    aligned_df = aligner.align(
        corpus.with_conflicting_columns(documents(spark, rows), *ARRAY_COLUMNS)
    )
    corpus.assert_extra_columns_preserved(collect_dicts(aligned_df))
    assert_rows_equal(
        aligned_df.select("doc_id", *ARRAY_COLUMNS),
        [(doc_id, *compute_expected_arrays(text)) for doc_id, text in rows],
    )
    links_df = aligned_df.withColumn(
        "links", summarise_alignment(aligner.alignment(aligned_df["text"]))["links"]
    )
    corpus.assert_extra_columns_preserved(
        collect_dicts(score_links(links_df.selectExpr("*", "'extra' AS n_best")))
    )


def test_large_group_links_are_counted_without_exploding(spark):
    arrays = (
        "array_repeat(5, 300000), array_repeat(7, 200000), array(300000), array(200000)"
    )
    fields = ", ".join(f"{name}: array<int>" for name in ARRAY_COLUMNS)
    alignments_df = spark.range(1).selectExpr(
        f"CAST(struct({arrays}) AS struct<{fields}>) AS alignment"
    )
    assert_rows_equal(
        alignments_df.select(summarise_alignment("alignment")["links"]),
        [([{"a_id": 5, "b_id": 7, "n": 6 * 10**10}],)],
    )


@pytest.mark.parametrize("broadcast_pairs", [joins.MAX_BROADCAST_GROUPS, 0])
def test_metrics_match_reference_on_edge_cases(
    spark, tmp_path, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", broadcast_pairs)
    rows = [
        *enumerate(ODD_TEXTS),
        (None, "one more"),
        (50, "twice"),
        (50, "twice"),
        (51, corpus.text(1, 30_000)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        token_alignment(spark, str(tmp_path)), compute_expected_metrics(rows)
    )


def test_metrics_match_reference_on_sample_and_empty_table(spark, tiny, tmp_path):
    rows = [
        tuple(row.values())
        for row in table_rows(tiny, "SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(token_alignment(spark, tiny), compute_expected_metrics(rows))
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(token_alignment(spark, str(tmp_path)), [])
