"""Quality filtering based on text statistics and a likelihood ratio against trusted documents.

The score is the log-likelihood ratio of two multinomials over hashed n-grams, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023), but normalized by the number
of n-grams and compared with a fixed threshold instead of used for resampling. Only built-in Spark
functions are used, and scoring requires no shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from listing_lake.llm.rows import (
    add_fields,
    bind_once,
    broadcast_if_small,
    checkpoint_rows,
    load_corpus,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAMS_PER_WORD = 3


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _words() -> Column:
    return regexp_extract_all(_text_or_empty(), lit(_WORD_PATTERN), 0)


def _ngram_buckets(
    word: Column, previous_word: Column, num_buckets: int
) -> list[Column]:
    """Return the hash buckets of a word's unigram, its bigram with the previous word, and its two-character suffix.

    Suffixes capture markup and all-caps text even for words that are rare in both corpora.
    """
    hashes = (
        F.hash(word),
        F.hash(lit(2), previous_word, word),
        F.hash(lit(3), substring(word, -2, 2)),
    )
    return [pmod(value, lit(num_buckets)) for value in hashes]


def _bucket_counts(docs: DataFrame, num_buckets: int) -> list[int]:
    words_df = docs.select(_words().alias("word")).withColumn(
        "previous", array_prepend("word", lit(None))
    )
    pairs_df = words_df.select(inline(arrays_zip("word", "previous"))).filter(
        col("word").isNotNull()
    )
    ngrams_df = pairs_df.select(
        explode(
            array(*_ngram_buckets(col("word"), col("previous"), num_buckets))
        ).alias("bucket")
    )
    counts = dict(ngrams_df.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        previous_key, next_key = (
            key_fn(get(sorted_array, index + step)) for step in (-1, 1)
        )
        return (key_fn(element) == previous_key) | (key_fn(element) == next_key)

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Windows are first sorted as integers, with the hash in the high bits and the position in the low
    bits. Only the few with matching hashes are then compared as strings, so the count is exact
    without taking quadratic time.
    """

    def encode_window(_: Column, index: Column) -> Column:
        window_hash = F.hash(*(words[index + step] for step in range(REPEAT_WINDOW)))
        return shiftleft(window_hash.cast("bigint"), 32) + index

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("window"),
            start.alias("start"),
        )

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    candidates = bind_once(
        sort_array(transform(start_words, encode_window)),
        lambda a: _filter_adjacent_duplicates(a, lambda n: shiftright(n, 32)),
    )
    repeated = bind_once(
        sort_array(transform(candidates, decode_window)),
        lambda a: _filter_adjacent_duplicates(a, lambda s: s["window"]),
    )
    covered_positions = transform(
        repeated, lambda s: sequence(s["start"], s["start"] + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _text_statistics(words: Column) -> list[Column]:
    non_blank_lines = F.filter(
        split(_text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    stats = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(_text_or_empty(), lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return [value.cast("bigint").alias(name) for name, value in stats.items()]


@dataclass(frozen=True)
class QualityModel:
    """Stores, for each n-gram bucket, the log ratio of its frequency in the trusted and raw corpora."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls, raw_df: DataFrame, trusted_df: DataFrame, num_buckets: int = 1 << 14
    ) -> Self:
        """Fit the model on the n-gram counts of both corpora, collecting only bucket totals to the driver.

        Trusted frequencies are smoothed towards the raw ones, with an average pseudocount of one per
        bucket. With no trusted text, every log ratio is therefore 0 and only the base rules reject.
        """
        raw_counts = _bucket_counts(raw_df, num_buckets)
        trusted_counts = _bucket_counts(trusted_df, num_buckets)
        raw_total = sum(raw_counts) + num_buckets
        trusted_total = sum(trusted_counts) + num_buckets

        def log_ratio(raw_count: int, trusted_count: int) -> float:
            raw_frequency = (raw_count + 1) / raw_total
            return round(
                math.log(
                    (trusted_count + num_buckets * raw_frequency)
                    / trusted_total
                    / raw_frequency
                ),
                4,
            )

        return cls(tuple(map(log_ratio, raw_counts, trusted_counts)))

    def _mean_log_ratio(self, words: Column) -> Column:
        def sum_log_ratios(lookup: Column) -> Column:
            def score_word(word: Column, index: Column) -> Column:
                first, *rest = (
                    lookup[b]
                    for b in _ngram_buckets(
                        word, get(words, index - 1), len(self.log_ratios)
                    )
                )
                return sum(rest, first)

            return aggregate(
                transform(words, score_word), lit(0.0), lambda acc, x: acc + x
            )

        # The optimizer parses the JSON once; building an array literal element by element is much slower.
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return bind_once(lookup, sum_log_ratios) / greatest(
            size(words) * _NGRAMS_PER_WORD, lit(1)
        )

    def judge(self, docs: DataFrame, threshold: float = -0.5) -> DataFrame:
        """Add :data:`QUALITY_COLUMNS` to every row.

        A text fails the base rules if it has fewer than 50 words, or if over half of its words are in
        repeated 3-word windows. It is ``kept`` if it passes them and its ``log_ratio``, in nats
        per n-gram, is at least ``threshold``. Null text is treated as empty: all statistics are 0 and
        it fails. Each row is scored independently on its full text, so duplicate rows and null ids
        need no special handling, and empty input produces empty output.

        The default threshold allows for clean text in languages with few trusted documents, which
        can score -0.3.
        """

        def apply_rules(stats: Column) -> Column:
            is_repetitive = (
                100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
            )
            failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
            return stats.withField("base_failed", failed).withField(
                "kept", ~failed & (stats["log_ratio"] >= threshold)
            )

        stats = bind_once(
            _words(),
            lambda words: struct(
                *_text_statistics(words), self._mean_log_ratio(words).alias("log_ratio")
            ),
        )
        return add_fields(docs, bind_once(stats, apply_rules), *QUALITY_COLUMNS)


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts of documents that have at least one row in ``labels`` with ``quality`` 1."""
    trusted_ids = checkpoint_rows(
        labels.filter(col("quality") == 1).select("doc_id").distinct()
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
        .select("text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics and flags, using documents labelled good as the trusted corpus."""
    docs = load_corpus(spark, data_dir)
    model = QualityModel.fit(
        docs, trusted_texts(docs, load_corpus(spark, data_dir, "labels"))
    )
    return model.judge(docs).select("doc_id", *QUALITY_COLUMNS)
