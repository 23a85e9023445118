"""Remove passages that overlap with benchmark items from the training text.

The items are normalised and indexed in a suffix automaton, which is broadcast and matched against every document.
Each automaton holds one size-bounded shard of the benchmark. A benchmark that fits in a single shard needs one corpus
scan and no shuffle. A larger one needs a second scan to materialize the candidate passages that could contain a window.
All shards but the last search only those candidates, and their matches are merged with those of the last shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    xxhash64,
)

from tillroll.llm.automaton import ItemAutomaton
from tillroll.llm.batches import Columns, map_batches, with_computed_columns
from tillroll.llm.corpus import (
    PassthroughColumns,
    document_key_columns,
    read_corpus,
    text_bytes,
)
from tillroll.llm.window_filter import find_candidate_passages
from tillroll.llm.words import ALPHANUMERIC, Words, merge_spans, replace_spans
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import skew_join
from tillroll.storage.scratch import materialize

_MATCHES_SCHEMA = (
    "struct<spans: array<array<long>>, item_ids: array<string>, longest_match: long>"
)
_RESULT_SCHEMA = "n_words long, n_hit long, longest_match long, item_ids array<string>, cut_text binary"


@dataclass
class _DocumentMatches:
    """Benchmark matches for one document. Spans are word offsets within the document."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0


class _BenchmarkShard:
    """The vocabulary and suffix automaton for a subset of the benchmark items."""

    def __init__(self, items: pa.Table, window: int, item_share: float):
        words = Words(items["text"], ALPHANUMERIC, fold_case=True)
        encoded = words.spellings().dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        self._vocabulary = encoded.dictionary
        texts = (word_ids[start:end] for start, end in pairwise(words.offsets))
        self._automaton = ItemAutomaton(
            list(zip(items["item_id"].to_pylist(), texts, strict=True)),
            window,
            item_share,
        )

    def search(self, words: Words) -> dict[int, _DocumentMatches]:
        """Return matches keyed by row index in the batch, omitting texts with no match."""
        matches_by_row = defaultdict(_DocumentMatches)
        windows_by_row = defaultdict(set)
        for row, offset, word_ids in self._known_runs(words):
            for end, match_length, window_key in self._automaton.find(word_ids):
                matches = matches_by_row[row]
                matches.spans.append((offset + end - window_key[1], offset + end))
                matches.longest_match = max(matches.longest_match, match_length)
                windows_by_row[row].add(window_key)
        for row, window_keys in windows_by_row.items():
            matches_by_row[row].item_ids.update(
                *(self._automaton.items_with[key] for key in window_keys)
            )
        return matches_by_row

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield in-vocabulary runs long enough to contain a window. Out-of-vocabulary words reset the automaton."""
        word_ids = (
            pc.index_in(words.spellings(), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(
            np.append(oov_positions + 1, words.offsets[:-1]), kind="stable"
        )
        ends = np.sort(np.append(oov_positions, words.offsets[1:]), kind="stable")
        is_long_enough = ends - starts >= self._automaton.shortest_window
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        for row, offset, start, end in np.stack(
            [rows, starts - words.offsets[rows], starts, ends], 1
        ).tolist():
            yield row, offset, word_ids[start:end].tolist()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    item_share: float = 1.0,
    hit_percent: int = 5,
    part_bytes: int = 2**21,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match is replaced by a
    newline if it is at least ``window`` words long or covers the fraction ``item_share`` of an item. The added columns
    are ``n_words`` (original word count), ``n_hit`` (words removed), ``longest_match`` (longest removed match, in
    words), ``item_ids`` (matched items, sorted as strings) and ``contaminated`` (true if ``n_hit`` is positive and at
    least ``hit_percent`` percent of ``n_words``).

    Each input row, including duplicates, is processed independently and returned once with its other columns. Null
    text has no words and stays null. Items without words match nothing. Items with a null id still match but are
    omitted from ``item_ids``. An empty benchmark leaves the text unchanged. Each automaton is built from at most
    ``part_bytes`` of items, or from a single larger item.
    """
    sc = docs.sparkSession.sparkContext
    passthrough = PassthroughColumns(docs)
    keys = document_key_columns()
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    *earlier_shards, last_shard = _shard_benchmark(items, part_bytes)

    def broadcast_shard(shard: DataFrame) -> Broadcast:
        return sc.broadcast(_BenchmarkShard(shard.toArrow(), window, item_share))

    def search_shard(shard: DataFrame) -> DataFrame:
        shard_bc = broadcast_shard(shard)
        schema = f"fingerprint long, id_order long, findings {_MATCHES_SCHEMA}"
        matches_df = materialize(
            map_batches(candidates_df, partial(_find_matches, shard_bc), schema),
            "findings",
        )
        shard_bc.destroy()
        return matches_df

    df = passthrough.beside({**keys, "bytes": text_bytes()})
    if earlier_shards:
        candidates_df = find_candidate_passages(
            df.select(*keys, "bytes"), items, window, item_share
        )
        matches_df = (
            union_by_name(*map(search_shard, earlier_shards))
            .groupBy(*keys)
            .agg(collect_set("findings").alias("earlier"))
        )
        df = skew_join(df, matches_df, "fingerprint", "left", also_on=["id_order"])
    else:
        df = df.withColumn("earlier", lit(None).cast(f"array<{_MATCHES_SCHEMA}>"))
    inputs = {name: col(name) for name in ("bytes", "earlier")}
    result_df = with_computed_columns(
        df,
        inputs,
        partial(_decontaminate_batch, broadcast_shard(last_shard)),
        _RESULT_SCHEMA,
    )
    n_hit = col("n_hit")
    text_col = passthrough.neutral("text")
    result_df = result_df.withColumns(
        {
            text_col: coalesce(col("cut_text").cast("string"), text_col),
            "contaminated": (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words")),
        }
    )
    return passthrough.restore(
        result_df, ["n_words", "n_hit", "longest_match", "item_ids", "contaminated"]
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, with a count and hash of the matched items."""
    result_df = decontaminate(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return result_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _shard_benchmark(
    items: DataFrame, part_bytes: int, depth: int = 0
) -> list[DataFrame]:
    """Recursively hash-partition the items until each shard fits in ``part_bytes`` or holds a single item."""
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    n_items, total_bytes = items.agg(count("*"), F.sum(item_bytes)).first()
    if n_items <= 1 or total_bytes <= part_bytes:
        return [items]
    n_shards = math.ceil(1.25 * total_bytes / part_bytes)
    shard_id = pmod(xxhash64("item_id", "text", lit(depth)), lit(n_shards))
    return [
        shard
        for i in range(n_shards)
        for shard in _shard_benchmark(items.where(shard_id == i), part_bytes, depth + 1)
    ]


def _find_matches(part: Broadcast, batch: pa.RecordBatch) -> Columns:
    matches_by_row = part.value.search(
        Words(batch["bytes"], ALPHANUMERIC, fold_case=True)
    )
    rows = np.fromiter(matches_by_row, np.int64)
    match_records = []
    for offset, matches in zip(
        batch["before"].take(rows).to_pylist(), matches_by_row.values(), strict=True
    ):
        spans = [
            (offset + start, offset + end) for start, end in merge_spans(matches.spans)
        ]
        match_records.append(
            (spans, sorted(matches.item_ids - {None}), matches.longest_match)
        )
    return {
        **{key: batch[key].take(rows) for key in ("fingerprint", "id_order")},
        "findings": match_records,
    }


def _decontaminate_batch(part: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["bytes"], ALPHANUMERIC, fold_case=True)
    matches_by_row = part.value.search(words)
    for row, earlier_matches in enumerate(batch["earlier"].to_pylist()):
        for shard_matches in earlier_matches or ():
            matches_by_row[row].spans += map(tuple, shard_matches["spans"])
            matches_by_row[row].item_ids.update(shard_matches["item_ids"])
            matches_by_row[row].longest_match = max(
                matches_by_row[row].longest_match, shard_matches["longest_match"]
            )

    defaults = {"n_hit": 0, "longest_match": 0, "item_ids": [], "cut_text": None}
    columns = {name: [value] * len(batch) for name, value in defaults.items()}
    for row, matches in matches_by_row.items():
        spans, first_word, first_byte = (
            merge_spans(matches.spans),
            words.offsets[row],
            words.text_offsets[row],
        )
        byte_spans = [
            (
                words.starts[first_word + start] - first_byte,
                words.ends[first_word + end - 1] - first_byte,
            )
            for start, end in spans
        ]
        columns["n_hit"][row] = sum(end - start for start, end in spans)
        columns["longest_match"][row] = matches.longest_match
        columns["item_ids"][row] = sorted(matches.item_ids - {None})
        columns["cut_text"][row] = replace_spans(words.texts[row], byte_spans, b"\n")
    return {"n_words": words.counts, **columns}
