"""Build fill-in-the-middle (FIM) examples (Bavarian et al., 2022) by moving a text's middle span to the end.

Texts are split only at unit boundaries, so words stay intact. A unit is a run of A-Z and a-z, or any
other single character. The two split points are sampled as unit indices, then converted to character
offsets with a skip list whose levels count both units and code points.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)

from listing_lake.llm.rows import add_fields, load_corpus
from listing_lake.llm.skip_list import SkipList
from listing_lake.llm.words import (
    SPLIT_ON_WHITESPACE,
    build_text_buffer,
    iter_text_slices,
)

_SPLIT_FIELDS = ("n_units", "prefix_chars", "middle_chars")
_HEX_DIGITS_PER_DRAW = 8


def _split_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit lengths of the space-joined texts, and each text's first unit index and unit count."""
    data, separators = build_text_buffer(texts, SPLIT_ON_WHITESPACE)
    # Every UTF-8 code point has exactly one byte that is not a continuation byte.
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[char_offsets]
    is_letter = (lead_bytes >= ord("a")) & (lead_bytes <= ord("z"))
    unit_starts = np.flatnonzero(np.append(True, ~(is_letter[1:] & is_letter[:-1])))
    separator_indices = np.searchsorted(
        unit_starts, np.searchsorted(char_offsets, separators)
    )
    return (
        np.diff(unit_starts),
        separator_indices[:-1] + 1,
        np.diff(separator_indices) - 1,
    )


def _cut(texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array) -> pa.Array:
    draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
    splits = np.zeros((len(_SPLIT_FIELDS), len(texts)), np.int64)
    for chunk in iter_text_slices(texts):
        unit_lengths, first_units, unit_counts = _split_units(texts[chunk])
        unit_indices = np.vstack(
            [
                first_units,
                first_units + np.sort(draws[:, chunk] % (unit_counts + 1), axis=0),
            ]
        )
        offsets = (
            SkipList(unit_lengths)
            .chars_before(unit_indices.ravel())
            .reshape(unit_indices.shape)
        )
        splits[:, chunk] = unit_counts, *np.diff(offsets, axis=0)
    return pa.StructArray.from_arrays(list(splits), _SPLIT_FIELDS)


@dataclass(frozen=True)
class FillInMiddle:
    """Apply FIM to ``percent`` of the texts, using suffix-prefix-middle order for ``spm_percent`` of those.

    All random draws come from the SHA-256 of ``seed`` and the document id, so task retries are
    deterministic. The three sentinel tokens must be distinct, and none may start with a suffix of
    itself or another.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        sentinels = self._marks
        suffixes = tuple(
            sentinel[start:]
            for sentinel in sentinels
            for start in range(1, len(sentinel))
        )
        is_nested = sum(
            inner in outer for inner in sentinels for outer in sentinels
        ) > len(sentinels)
        if is_nested or any(sentinel.startswith(suffixes) for sentinel in sentinels):
            raise ValueError("marks that can overlap would make an example ambiguous")

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _draw(self, index: int) -> Column:
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        return conv(
            digest.substr(1 + index * _HEX_DIGITS_PER_DRAW, _HEX_DIGITS_PER_DRAW),
            16,
            10,
        ).cast("bigint")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the FIM example as ``output``, along with ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

        Form ``psm`` is prefix, suffix and middle, each preceded by its sentinel; ``spm`` puts the suffix
        first. A text that is null, empty or contains a sentinel stays ``plain``: its output is the text
        (an empty string for null) and both lengths are null. Equal split points give an empty middle.
        Rows are processed independently, so duplicate rows get identical results and empty input gives
        empty output. A null id is hashed as an empty string. Texts are never truncated.
        """
        text = coalesce("text", lit(""))
        split_udf = arrow_udf(
            _cut, ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
        )
        splits_df = add_fields(
            docs, split_udf(text, self._draw(0), self._draw(1)), *_SPLIT_FIELDS
        )

        has_sentinel = greatest(*(text.contains(sentinel) for sentinel in self._marks))
        is_plain = (text == "") | has_sentinel | (self._draw(2) % 100 >= self.percent)
        form_expr = (
            when(is_plain, "plain")
            .when(self._draw(3) % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )

        form = col("form")
        prefix_len = col("prefix_chars")
        middle_len = col("middle_chars")
        prefix = concat(lit(self.prefix_mark), left(text, prefix_len))
        suffix = concat(
            lit(self.suffix_mark), substr(text, prefix_len + middle_len + 1)
        )
        middle = concat(lit(self.middle_mark), substr(text, prefix_len + 1, middle_len))
        output = (
            when(form == "psm", concat(prefix, suffix, middle))
            .when(form == "spm", concat(suffix, prefix, middle))
            .otherwise(text)
        )
        lengths = {
            "prefix_chars": when(form != "plain", prefix_len),
            "middle_chars": when(form != "plain", middle_len),
        }
        return add_fields(
            splits_df, struct(form_expr.alias("form")), "form"
        ).withColumns({"output": output, **lengths})

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text of a FIM example from its sentinels, without the stored lengths."""
        context, middle = (
            substring_index(output, self.middle_mark, side) for side in (1, -1)
        )

        def split_context(first_sentinel: str, second_sentinel: str) -> list[Column]:
            first, second = (
                substring_index(context, second_sentinel, side) for side in (1, -1)
            )
            return [substr(first, lit(len(first_sentinel) + 1)), second]

        def reassemble(prefix: Column, suffix: Column) -> Column:
            return concat(prefix, middle, suffix)

        return (
            when(
                form == "psm",
                reassemble(*split_context(self.prefix_mark, self.suffix_mark)),
            )
            .when(
                form == "spm",
                reassemble(
                    *reversed(split_context(self.suffix_mark, self.prefix_mark))
                ),
            )
            .otherwise(output)
        )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's split points, with SHA-256 digests of its FIM example and the restored text."""
    fim = FillInMiddle()
    examples_df = fim.apply(load_corpus(spark, data_dir))
    return examples_df.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fim.restore(col("output"), col("form")), 256).alias("restored_sha256"),
    )
