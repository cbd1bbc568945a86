"""Detect benchmark contamination in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Both sides
keep the minimum of every ``span - k + 1`` consecutive k-gram hashes, so any shared run of ``span`` words yields a
shared fingerprint. Fingerprints are joined, and each match is extended in both directions by comparing the words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    bounds_of,
    map_texts,
    concat_ranges,
    select_texts,
    sanitize_text,
)
from quayside.llm.joins import MaterializedTable
from quayside.llm.words import Words, ngram_hashes, split_words
from quayside.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words match the benchmark.
CONTAMINATION_RATIO_DENOMINATOR = 20
FILTER_BITS_PER_FINGERPRINT = 4096
MAX_FILTER_BITS = 2**28

# Words are runs of lowercase ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_FINGERPRINTED_SCHEMA = """
    doc_id bigint, text_hash bigint, n_words bigint, fingerprints array<struct<
        hash: bigint, span: int, position: bigint, before: array<binary>, onward: array<binary>>>
"""
_BITMAP_BITS = 32_768


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if shorter. Matching ignores ASCII case.
    Each output row has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the disjoint matched ``spans`` (word offsets,
    end exclusive), ``item_ids`` as sorted strings, and ``contaminated``. Texts with no words never match.
    Items with a null ID still match but are omitted from ``item_ids``. Rows with the same ID are each evaluated
    on their own text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = _fingerprint_benchmark(benchmark, window)
    spans, hash_filter = _build_hash_filter(items.rows)

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch["text"]), _SEPARATORS)
        fingerprints = _compute_fingerprints(words, spans, window, hash_filter.value)
        return [
            batch["doc_id"],
            batch["text_hash"],
            np.diff(words.bounds),
            fingerprints,
        ]

    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    fingerprinted = materialize(
        map_texts(texts, fingerprint_batch, _FINGERPRINTED_SCHEMA)
    )
    candidates = items.join_to(
        fingerprinted.select("doc_id", "text_hash", F.inline("fingerprints")),
        ["hash", "span"],
        "inner",
    )
    matched_spans = candidates.select(
        "*",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("onward", "item_onward")).alias(
            "end"
        ),
    ).filter("end - start >= item_window")
    distinct_spans = F.collect_set(F.struct("start", "end"))
    matches = matched_spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(distinct_spans["start"]).alias("starts"),
        F.sort_array(distinct_spans["end"]).alias("ends"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    matches = matches.select(
        "doc_id",
        "text_hash",
        _merge_spans(F.col("starts"), F.col("ends")).alias("spans"),
        "item_ids",
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        MaterializedTable(matches)
        .join_to(fingerprinted.drop("fingerprints"), ["doc_id", "text_hash"])
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (F.col("n_hit") * ratio_denominator >= F.col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    results = find_contamination(docs, benchmark, window, ratio_denominator)
    contaminated = MaterializedTable(
        results.filter("contaminated").select("doc_id", "text_hash")
    )
    return contaminated.filter(
        docs, "left_anti", doc_id=F.col("doc_id"), text_hash=F.xxhash64(sanitize_text())
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hashes over sliding windows of ``width``, taking the leftmost on ties."""
    num_windows = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, width):
        candidates = hashes[offset : offset + num_windows]
        np.maximum(
            min_offsets, (candidates < min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[np.arange(num_windows) + min_offsets] = True
    return np.flatnonzero(is_selected)


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> MaterializedTable:
    """Fingerprint benchmark items. Those shorter than ``window`` use a power-of-two span to limit document passes."""
    spans = [2**power for power in range((window - 1).bit_length())] + [window]

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch["text"]), _SEPARATORS)
        return [
            batch["item_id"],
            np.diff(words.bounds),
            _compute_fingerprints(words, spans, window),
        ]

    texts = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    schema = _FINGERPRINTED_SCHEMA.replace(
        "doc_id bigint, text_hash bigint", "item_id string"
    )
    fingerprints = map_texts(texts, fingerprint_batch, schema).select(
        "item_id", "n_words", F.inline("fingerprints")
    )
    item_span = F.array_max(
        F.filter(F.lit(spans), lambda span: span <= F.col("n_words"))
    )
    return MaterializedTable(
        fingerprints.filter(F.col("span") == item_span).select(
            "hash",
            "span",
            "item_id",
            F.least("n_words", F.lit(window)).alias("item_window"),
            F.col("before").alias("item_before"),
            F.col("onward").alias("item_onward"),
        )
    )


def _build_hash_filter(fingerprints: DataFrame) -> tuple[list[int], Broadcast]:
    """Return the spans in use and a size-bounded bitmap that filters out most non-benchmark hashes before the join."""
    count, spans = fingerprints.agg(F.count("*"), F.collect_set("span")).first()
    num_bits = min(
        max(2 ** (count * FILTER_BITS_PER_FINGERPRINT).bit_length(), _BITMAP_BITS),
        MAX_FILTER_BITS,
    )
    slots = fingerprints.select(F.pmod("hash", F.lit(num_bits)).alias("slot"))
    blocks = slots.groupBy(F.expr(f"slot DIV {_BITMAP_BITS}")).agg(
        F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS)
    )
    bitmap = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for block_index, block in blocks.collect():
        bitmap[block_index] = np.frombuffer(block, np.uint8)
    return sorted(spans), fingerprints.sparkSession.sparkContext.broadcast(
        bitmap.ravel()
    )


def _compute_fingerprints(
    words: Words, spans: Sequence[int], window: int, bitmap: np.ndarray | None = None
) -> pa.Array:
    """Compute each text's fingerprints with up to a window of context per side. ``before`` is in reverse order."""
    word_hashes = words.hashes()
    fingerprints = [np.empty((3, 0), np.int64)]
    for span in spans:
        ngram_size = -(-3 * span // 5)
        ngrams = ngram_hashes(word_hashes, ngram_size)
        # Windows that cross a text boundary only add extra fingerprints, and match extension stops at the boundary.
        positions = winnow(ngrams, span - ngram_size + 1)
        hashes = ngrams[positions].view(np.int64)
        if bitmap is not None:
            slots = hashes & (8 * len(bitmap) - 1)
            candidate_indices = np.flatnonzero((bitmap[slots >> 3] >> (slots & 7)) & 1)
            positions = positions[candidate_indices]
            hashes = hashes[candidate_indices]
        fingerprints.append(np.stack([positions, hashes, np.full(len(hashes), span)]))
    fingerprints = np.hstack(fingerprints)
    positions, hashes, span_lengths = fingerprints[:, np.argsort(fingerprints[0])]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    word_offsets = positions - words.bounds[text_indices]

    def extract_context(starts: np.ndarray, lengths: np.ndarray, step: int) -> pa.Array:
        context_words = words.vocabulary.take(
            words.codes[step * concat_ranges(step * starts, lengths)]
        )
        return pa.ListArray.from_arrays(
            bounds_of(lengths).astype(np.int32), context_words
        )

    left_context = extract_context(
        positions - 1, np.minimum(word_offsets, window - 1), -1
    )
    right_context = extract_context(
        positions, np.minimum(words.bounds[text_indices + 1] - positions, window), 1
    )
    fields = {
        "hash": hashes,
        "span": span_lengths,
        "position": word_offsets,
        "before": left_context,
        "onward": right_context,
    }
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds).astype(np.int32), records
    )


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. Both arrays must be sorted, so a start past the previous end marks a gap."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
