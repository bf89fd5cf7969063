"""Allow or block URLs by host and path rules, using a sorted index of digests.

Spark sorts the rules by their 64-bit xxHash and writes them as Arrow files. Each executor fetches
the files once and memory-maps them, so its tasks share a single off-heap copy. Each batch of URLs
is looked up with a vectorised binary search. A hit counts only if the stored rule equals the probe,
so a hash collision cannot block a page. The pages themselves are not shuffled. If the index is too
large to replicate to every executor's disk, it stays sharded and the probes are routed to the shards.
"""

import math
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    left,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    right,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from listing_lake.llm.rows import (
    join_results,
    bind_once,
    checkpoint_rows,
    load_corpus,
    temp_column_name,
)
from listing_lake.llm.shards import probe_shards
from listing_lake.operators.joins import skew_join
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import new_temp_path

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
DEFAULT_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Maximum index size to replicate to each executor's disk. Larger indexes are probed shard by shard.
MAX_INDEX_BYTES = 8 << 30
BYTES_PER_FILE = 64 << 20
_BYTES_PER_ENTRY = 16
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH = "rule string, blocked boolean"


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _serialize_shard(entries: pa.Table) -> pa.Table:
    """Sort a shard's entries by digest and serialize them as an Arrow IPC stream."""
    table = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


def _memory_map_batch(path: str) -> pa.RecordBatch:
    return pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()


def _iter_confirmed_matches(
    entries: pa.RecordBatch, digests: np.ndarray, probes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of probes that exactly match a rule in ``entries``, with their ``blocked`` flags."""
    stored_digests = entries["digest"].to_numpy()
    pending = np.flatnonzero(
        (digests >= stored_digests[0]) & (digests <= stored_digests[-1])
    )
    positions = np.searchsorted(stored_digests, digests[pending])
    while len(pending):
        digest_matches = stored_digests[positions] == digests[pending]
        pending = pending[digest_matches]
        positions = positions[digest_matches]
        rule_matches = pc.equal(
            entries["rule"].take(positions), probes.take(pending)
        ).to_numpy(zero_copy_only=False)
        yield pending[rule_matches], entries["blocked"].take(
            positions[rule_matches]
        ).to_numpy(zero_copy_only=False)
        should_advance = ~rule_matches & (positions + 1 < len(stored_digests))
        pending = pending[should_advance]
        positions = positions[should_advance] + 1


def _open_shard(content: pa.Buffer) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Memory-map a shard from local disk and return its lookup function. The mapping outlives the temp file."""
    with tempfile.NamedTemporaryFile() as file:
        file.write(content)
        file.flush()
        entries = _memory_map_batch(file.name)

    def lookup_rules(probes: pa.RecordBatch) -> pa.RecordBatch:
        is_rule, is_blocked = np.zeros((2, len(probes)), bool)
        for hits, blocked in _iter_confirmed_matches(
            entries, probes["digest"].to_numpy(), probes["rule"]
        ):
            is_rule[hits], is_blocked[hits] = True, blocked
        return pa.record_batch({"rule": probes["rule"], "blocked": is_blocked}).filter(
            is_rule
        )

    return lookup_rules


@dataclass(frozen=True)
class _MappedIndex:
    """A memory-mapped index, referenced by the names of the files distributed to every executor."""

    files: tuple[str, ...]

    def probe(self, candidates: pa.Array, digests: pa.Array) -> pa.Array:
        """Return each URL's longest candidate that matches a rule. Ties go to the last candidate."""
        probes = candidates.flatten()
        digests = digests.flatten().to_numpy()
        is_rule = np.zeros(len(probes), bool)
        is_blocked = np.zeros(len(probes), bool)
        for name in self.files:
            entries = _memory_map_batch(SparkFiles.get(name))
            for hits, blocked in _iter_confirmed_matches(entries, digests, probes):
                is_rule[hits], is_blocked[hits] = True, blocked
        hits = np.flatnonzero(is_rule)
        url_indices = np.repeat(
            np.arange(len(candidates)), pc.list_value_length(candidates)
        )[hits]
        ranks = np.full(len(candidates), -1)
        np.maximum.at(
            ranks,
            url_indices,
            pc.utf8_length(probes.take(hits)).to_numpy().astype(np.int64) << 32 | hits,
        )
        best_indices = pa.array(ranks & 0xFFFFFFFF, mask=ranks < 0)
        return pa.StructArray.from_arrays(
            [probes.take(best_indices), pa.array(is_blocked).take(best_indices)],
            ["rule", "blocked"],
        )


class UrlFilter:
    """An index of (``host``, ``path``, ``verdict``) rules, reusable across DataFrames of pages.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host. A rule listed with both verdicts blocks.
    A null path is treated as empty and matches every path. Rules without a host are ignored.
    """

    def __init__(
        self,
        rules: DataFrame,
        max_index_bytes: int = MAX_INDEX_BYTES,
        digest_bits: int = 64,
    ):
        path = coalesce("path", lit(""))
        is_valid = (
            col("verdict").isin(ALLOW, BLOCK)
            & ~col("host").contains("/")
            & path.rlike("^(/|$)")
        )
        is_blocked = when(is_valid, col("verdict") == BLOCK).otherwise(
            raise_error(
                concat_ws(
                    " ",
                    lit("not a host, a path and a verdict:"),
                    "host",
                    "path",
                    "verdict",
                )
            )
        )
        grouped_rules = rules.filter(col("host") != "").groupBy(
            _lowercase_host(col("host")).alias("host"), path.alias("path")
        )
        entries = checkpoint_rows(
            grouped_rules.agg(F.max(is_blocked).alias("blocked")),
            bytes=F.sum(octet_length(concat("host", "path")) + _BYTES_PER_ENTRY),
            longest_host=F.max(F.length("host")),
            path_lengths=sort_array(collect_set(F.length("path"))),
        )
        self._longest_host = entries.metrics["longest_host"] or 0
        self._path_lengths = entries.metrics["path_lengths"]
        self._dropped_bits = 64 - digest_bits
        index_bytes = entries.metrics["bytes"] or 0
        self._n_shards = math.ceil(index_bytes / BYTES_PER_FILE)
        sharded_rules = self._placed(
            entries.rows.select(concat("host", "path").alias("rule"), "blocked")
        )
        self._shards = sharded_rules.groupBy("shard").applyInArrow(
            _serialize_shard, "shard bigint, content binary"
        )
        if index_bytes <= max_index_bytes:
            self._index = self._distribute()
        else:
            self._index, self._shards = None, checkpoint_rows(self._shards).rows

    def _digest(self, rule: Column) -> Column:
        return shiftright(xxhash64(rule), self._dropped_bits)

    def _placed(self, rules: DataFrame) -> DataFrame:
        """Add each rule's ``digest`` and ``shard``, partitioning the digest space into equal ranges."""
        shard = shiftright(
            shiftrightunsigned(xxhash64("rule"), 32) * self._n_shards, 32
        )
        return rules.withColumns({"digest": self._digest(col("rule")), "shard": shard})

    def _distribute(self) -> _MappedIndex:
        if not self._n_shards:
            return _MappedIndex(())
        spark = self._shards.sparkSession
        index_dir = new_temp_path(spark, "url-index")
        # The text format writes each value's bytes unchanged, and Arrow ignores the trailing newline.
        self._shards.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(index_dir)
        paths = [
            row.path
            for row in spark.read.format("binaryFile")
            .load(index_dir)
            .select("path")
            .collect()
        ]
        for path in paths:
            spark.sparkContext.addFile(path)
        return _MappedIndex(tuple(path.rpartition("/")[2] for path in paths))

    def _candidates(self) -> Column:
        """Build lookup keys: each domain suffix of the host with each path prefix as long as some rule's path."""
        path_lengths = lit(self._path_lengths).cast("array<int>")
        host_suffix = right(col("host"), lit(self._longest_host + 1))
        label_counts = sequence(lit(1), size(split(host_suffix, r"\.")))

        def prepend_domains(prefixes: Column) -> Column:
            def build_domain_candidates(label_count: Column) -> Column:
                domain = call_function(
                    "substring_index", host_suffix, lit("."), -label_count
                )
                return transform(prefixes, lambda prefix: concat(domain, prefix))

            return flatten(transform(label_counts, build_domain_candidates))

        prefix_lengths = F.filter(
            path_lengths, lambda length: length <= F.length("path")
        )
        return bind_once(
            transform(prefix_lengths, lambda length: left(col("path"), length)),
            prepend_domains,
        )

    def _routed(self, pages: DataFrame) -> DataFrame:
        """Look up the best rule for each distinct host and path in the shards. Shared candidates are probed once."""
        key = struct("host", "path").alias("key")
        probes = (
            pages.select("host", "path")
            .distinct()
            .select(key, posexplode(self._candidates()).alias("place", "rule"))
        )
        best_match = F.max(
            struct(F.length("rule").alias("length"), "place", "rule", "blocked")
        )
        distinct_probes = self._placed(probes.select("rule").distinct())
        matched_rules = probe_shards(
            self._shards, self._n_shards, distinct_probes, _open_shard, _MATCH
        )
        return (
            skew_join(probes, matched_rules, ["rule"])
            .groupBy("key")
            .agg(
                best_match["rule"].alias("rule"), best_match["blocked"].alias("blocked")
            )
        )

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and ``verdict``.

        The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path
        follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
        If no rule matches, ``rule`` is null and the verdict is ``default``. URLs are never
        truncated. Duplicate rows get identical results, and empty input gives empty output.
        """
        parsed = pages.withColumns(
            {
                "host": _lowercase_host(_extract_url_part(1)),
                "path": _extract_url_part(2),
            }
        )

        def build_result_columns(match: Column) -> dict[str, Column]:
            verdict = (
                when(match["rule"].isNull(), default)
                .when(match["blocked"], BLOCK)
                .otherwise(ALLOW)
            )
            return {"rule": match["rule"], "verdict": verdict}

        if self._index is None:
            return join_results(
                parsed,
                struct("host", "path"),
                self._routed(parsed),
                build_result_columns,
            )
        index = self._index
        candidates_col = temp_column_name()
        match_col = temp_column_name()

        def probe(candidates: pa.Array, digests: pa.Array) -> pa.Array:
            return index.probe(candidates, digests)

        match = arrow_udf(probe, _MATCH)(
            candidates_col, transform(candidates_col, self._digest)
        )
        matched = parsed.withColumn(candidates_col, self._candidates()).withColumn(
            match_col, match
        )
        return matched.withColumns(build_result_columns(col(match_col))).drop(
            candidates_col, match_col
        )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`DEFAULT_RULES` to every page. Pages that match no rule are allowed."""
    verdicts = UrlFilter(create_local_df(spark, DEFAULT_RULES, RULE_SCHEMA)).judge(
        load_corpus(spark, data_dir, "pages")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
