"""Extend duplicate blocks to full passages by aligning their context with that of the earlier occurrence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, substr

from listing_lake.llm.alignment import SpanAligner, find_true_runs
from listing_lake.llm.rows import checkpoint_rows, release
from listing_lake.llm.words import TokenizedTexts, iter_text_slices
from listing_lake.operators.joins import skew_join
from listing_lake.sources.storage import WriteResult

_SIDES = ("ours", "theirs")
_SPAN_COLUMNS = ("owner", "start", "stop")


def _shingled(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's shingles in order, with their start and stop byte offsets."""
    for text_slice in iter_text_slices(texts):
        words = TokenizedTexts(texts[text_slice])
        shingles, offsets = words.shingles(width)
        for row, base_offset in enumerate(words.text_starts[:-1] + 1):
            word_slice = slice(*words.offsets[row : row + 2])
            starts = words.starts[word_slice] - base_offset
            stops = words.ends[word_slice][width - 1 :] - base_offset
            yield shingles[offsets[row] : offsets[row + 1]], starts, stops


def _covering_excerpt(side: str) -> Column:
    """Aggregate one side of all matches between two texts into a single covering byte range."""
    bounds = F.min(f"{side}.low").alias("low"), F.max(f"{side}.high").alias("high")
    return struct(F.min(f"{side}.owner").alias("owner"), *bounds).alias(side)


@dataclass(frozen=True)
class Corpus:
    """Document texts and the first occurrence of each distinct text.

    ``texts`` has the columns ``key``, ``owner`` and ``text``, where ``owner`` is a hash of the text.
    ``originals`` maps each owner to the ``key`` and sort position (``turn``) of its first row.
    """

    texts: DataFrame
    originals: DataFrame

    def excerpts(self, locations_df: DataFrame) -> DataFrame:
        """Add the ``text`` for each ``place``, a byte range from ``low`` to ``high`` in an ``owner``'s text.

        Excerpts are extracted only from originals, regardless of the number of copies. Duplicate rows of
        an original produce duplicate results.
        """
        keyed_df = locations_df.withColumn("owner", col("place.owner")).join(
            self.originals.drop("turn"), "owner"
        )
        excerpt = substr(
            col("text").cast("binary"),
            col("place.low") + 1,
            col("place.high") - col("place.low"),
        )
        return (
            self.texts.drop("owner")
            .join(keyed_df.drop("owner"), "key")
            .select(*locations_df.columns, excerpt.alias("text"))
        )


def extend(matches_df: DataFrame, corpus: Corpus, aligner: SpanAligner) -> WriteResult:
    """Return the ``(owner, start, stop)`` byte spans around the matches that ``aligner`` marks as duplicated.

    Each match has the locations ``ours`` and ``theirs``. All matches between two texts are aligned in one
    pass, and only excerpts are joined rather than full texts.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingled_sides = (
                _shingled(batch[f"{side}_text"], aligner.width) for side in _SIDES
            )
            spans = [
                (
                    location["owner"],
                    location["low"] + starts[start],
                    location["low"] + stops[stop - 1],
                )
                for location, (shingles, starts, stops), (other_shingles, _, _) in zip(
                    batch["ours"].to_pylist(), *shingled_sides, strict=True
                )
                for start, stop in find_true_runs(
                    aligner.repeats(shingles, other_shingles)
                )
            ]
            yield pa.record_batch(
                [*np.array(spans, np.int64).reshape(-1, len(_SPAN_COLUMNS)).T],
                _SPAN_COLUMNS,
            )

    pairs = checkpoint_rows(
        matches_df.groupBy("ours.owner", "theirs.owner")
        .agg(*map(_covering_excerpt, _SIDES))
        .select(*_SIDES)
    )
    locations_df = pairs.rows.select(explode(array(*_SIDES)).alias("place")).distinct()
    excerpts = checkpoint_rows(corpus.excerpts(locations_df).dropDuplicates(["place"]))
    joined_df = pairs.rows
    for side in _SIDES:
        joined_df = skew_join(
            joined_df, excerpts.rows.toDF(side, f"{side}_text"), [side]
        )
    passages = checkpoint_rows(
        joined_df.mapInArrow(
            align, ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
        )
    )
    release(pairs, excerpts)
    return passages
