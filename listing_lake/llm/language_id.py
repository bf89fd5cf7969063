"""Language identification using error-correcting output codes.

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed
byte n-grams (Dietterich and Bakiri, 1995). A text is assigned the language with the nearest codeword,
using the loss-weighted decoding of Escalera et al. (2008): each bit's loss is weighted by its
classifier's reliability for that language. This tolerates a few bit errors and lets near ties be flagged.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from listing_lake.llm.rows import add_fields, is_held_out, load_corpus
from listing_lake.llm.words import SPLIT_ON_NON_LETTERS, build_text_buffer, text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_EXHAUSTIVE_LANGUAGES = 6
NGRAM_BYTES = (2, 3, 4)
HASH_BITS = 17
# Train on chunks of this many bytes so that the classifiers also work on short texts.
CHUNK_BYTES = 48
EXAMPLES_PER_SHARD = 500
PIECES_PER_STEP = 256
EPOCHS = 2
LEARNING_RATE = 0.05
_TWO_SPACES = 0x2020
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: exhaustive for few languages, otherwise 10 log2(n) random bits."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    candidates = [rng.permuted(balanced_splits, axis=0) for _ in range(100)]
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + code.shape[1], 1).max()
    )


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte window at each position in or just before a word, and per-text offsets."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "   "
    )
    data, starts = build_text_buffer(padded, SPLIT_ON_NON_LETTERS)
    windows = np.ndarray(len(data) - 3, np.uint32, data, strides=(1,)).copy()
    positions = np.flatnonzero(windows & 0xFFFF != _TWO_SPACES)
    return windows[positions], np.searchsorted(positions, starts)


def _ngram_buckets(windows: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of each window's leading n-gram, as one array per n-gram length."""
    return [
        ((windows & (1 << 8 * n) - 1) * _HASH_MULTIPLIER >> 32 - HASH_BITS).astype(
            np.intp
        )
        for n in NGRAM_BYTES
    ]


def _train_shard(examples: pa.Table, codes: np.ndarray) -> pa.Table:
    """Fit every bit's classifier on one shard with AdaGrad, measuring accuracy on chunks not yet trained on."""
    chunks, labels = [], []
    for language in np.unique(examples["language"]):
        windows, _ = _byte_windows(
            examples["text"]
            .filter(pc.equal(examples["language"], language))
            .combine_chunks()
        )
        chunks.append(
            np.resize(windows, (math.ceil(len(windows) / CHUNK_BYTES), CHUNK_BYTES))
        )
        labels.append(np.full(len(chunks[-1]), language))
    chunks = np.concatenate(chunks)
    labels = np.concatenate(labels)
    class_counts = np.bincount(labels, minlength=len(codes))
    sample_weights = len(chunks) / np.count_nonzero(class_counts) / class_counts[labels]

    weights = np.zeros((codes.shape[1], 1 << HASH_BITS), np.float32)
    grad_sq_sums = np.ones_like(weights)
    n_correct = np.zeros(codes.T.shape)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(chunks)), math.ceil(len(chunks) / PIECES_PER_STEP)
        ):
            buckets, ngram_indices = np.unique(
                np.hstack(_ngram_buckets(chunks[batch])), return_inverse=True
            )
            for bit, targets in enumerate(codes[labels[batch]].T):
                margins = targets * weights[bit, buckets][ngram_indices].sum(axis=1)
                if epoch == 0:
                    n_correct[bit] += np.bincount(
                        labels[batch], margins >= 0, len(codes)
                    )
                residuals = (
                    targets * sample_weights[batch] * np.exp(-np.logaddexp(0, margins))
                )
                gradient = np.bincount(
                    ngram_indices.ravel(), np.repeat(residuals, ngram_indices.shape[1])
                )
                grad_sq_sums[bit, buckets] += gradient**2
                weights[bit, buckets] += (
                    LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[bit, buckets])
                )
    accuracy = (n_correct + 1) / (class_counts + 2)
    parameters = pa.array(list(np.hstack([accuracy, weights])), pa.list_(pa.float64()))
    return pa.table({"bit": np.arange(len(weights)), "parameters": parameters})


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageIdModel:
    """Language classifier holding the codewords, per-bit weights and per-language reliability of each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 8000) -> Self:
        """Train on ``text`` and ``lang``, ignoring rows with no language or no letters.

        At most ``max_examples`` whole texts are sampled by hash, with an equal quota per language.
        Shards are trained in parallel and their classifiers are averaged. Duplicate rows are not
        removed, and empty input produces a model with no languages.
        """
        valid_docs = docs.filter(col("lang").isNotNull() & _has_letter())
        counts = dict(
            valid_docs.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(counts)
        codes = build_codewords(len(counts))
        if len(languages) < 2:
            return cls(
                languages,
                codes,
                np.zeros((0, 1 << HASH_BITS), np.float32),
                np.zeros(codes.shape),
            )

        quota = max_examples / len(languages)
        n_shards = math.ceil(
            sum(min(count, quota) for count in counts.values()) / EXAMPLES_PER_SHARD
        )
        language_index = array_position(lit(list(languages)), col("lang")) - 1
        sample_rate = lit([quota / count for count in counts.values()])[col("language")]
        hashed_docs = valid_docs.select(
            language_index.alias("language"),
            xxhash64("doc_id", "text").alias("draw"),
            "text",
        )
        is_sampled = shiftrightunsigned("draw", 32) < sample_rate * 2**32
        sample = hashed_docs.filter(is_sampled).withColumn(
            "shard", pmod("draw", lit(n_shards))
        )

        def train(examples: pa.Table) -> pa.Table:
            sorted_examples = examples.sort_by(
                [("draw", "ascending"), ("language", "ascending")]
            )
            return _train_shard(sorted_examples[: max_examples // n_shards], codes)

        shard_params = (
            sample.repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train, "bit bigint, parameters array<double>")
        )
        means = (
            shard_params.groupBy("bit")
            .agg(Summarizer.mean(array_to_vector("parameters")))
            .collect()
        )
        accuracy, weights = np.hsplit(
            np.array([mean.toArray() for _, mean in sorted(means)]), [len(languages)]
        )
        return cls(
            languages,
            codes,
            weights.astype(np.float32),
            (accuracy / accuracy.mean(axis=0)).T,
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's log-odds for each full text, scaled down to the length of one chunk."""
        windows, offsets = _byte_windows(texts)
        buckets = _ngram_buckets(windows)
        lengths = np.diff(offsets)
        margins = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            window_scores = sum(weights.take(bucket_ids) for bucket_ids in buckets)
            margins[lengths > 0, bit] = np.add.reduceat(
                window_scores, offsets[:-1][lengths > 0], dtype=np.float64
            )
        return margins * (CHUNK_BYTES / np.maximum(lengths, CHUNK_BYTES))[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using each codeword's weighted logistic loss."""
        losses = [
            (np.logaddexp(0, -margins * code) * reliability).sum(axis=1)
            for code, reliability in zip(self.codes, self.reliability, strict=True)
        ]
        likelihoods = np.exp(np.min(losses, axis=0) - losses).T
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, docs: DataFrame, min_lead: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two probabilities differ by less than ``min_lead``. Ties
        are broken alphabetically. Null texts and texts without letters get ``und``, a score of 0 and
        the ambiguous flag, as do all texts if the model has no languages. Texts are never truncated.
        Rows are scored independently, so duplicates get identical results and empty input stays empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def classify(texts: pa.Array) -> pa.Array:
            model = LanguageIdModel(**broadcast_model.value)
            probs = model.decode(model.margins(texts))
            second_prob, top_prob = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[
                :, -2:
            ].T
            labels = pa.array(model.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, top_prob, top_prob - second_prob < min_lead],
                ["lang_pred", "score", "ambiguous"],
            )

        prediction = struct(
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            lit(True).alias("ambiguous"),
        )
        if self.languages:
            model_output = text_udf(
                classify, "lang_pred string, score double, ambiguous boolean"
            )("text")
            prediction = when(_has_letter(), model_output).otherwise(prediction)
        return add_fields(docs, prediction, "lang_pred", "score", "ambiguous")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = load_corpus(spark, data_dir).withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    predictions = LanguageIdModel.fit(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
