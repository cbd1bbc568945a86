"""Assign documents to small tiles (candidate blocks), so that every similar pair shares a tile.

Similar sets have similar sizes, so documents are first grouped into size bands. Bands grow with the corpus, so
prefix filtering splits each into one tile per rare shingle. The filter runs in two stages, with no false negatives:

1. Each set is sorted in one global order, with frequent shingles last according to a sketch of the corpus. Its
   *prefix* is long enough that the prefixes of similar sets share several shingles; ``tail`` is the suffix length.
   See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012).
2. The prefix shingles are counted exactly. As several are shared, each set can skip its largest tiles.
   A document that shares only a footer or a quotation with others is not assigned to any tile.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, map_texts, slice_text_batches
from quayside.llm.joins import MaterializedTable
from quayside.llm.shingles import Similarity, shingle_sets
from quayside.scratch import materialize, materialize_and_measure

SKETCH_STRIPES = 64
STRIPE_SLOTS = 65_536
SKETCH_SLOTS = SKETCH_STRIPES * STRIPE_SLOTS
LEAST_COMMON_COUNT = 64


def compute_shingle_stats(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, Broadcast]:
    """Compute each row's ``n_shingles`` and set ``fingerprint``, and a fixed-size frequency sketch, in one pass.

    Each sketch slot holds a frequency level (``heat``): 0 up to twice the mean count, then logarithmic in the count.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(SKETCH_SLOTS, np.uint32)
        for batch in slice_text_batches(batches):
            doc_shingles = shingle_sets(batch["text"], similarity.words)
            np.add.at(
                counts, np.concatenate(doc_shingles) & (SKETCH_SLOTS - 1), np.uint32(1)
            )
            nulls = pa.nulls(len(doc_shingles))
            yield [
                batch["doc_id"],
                list(map(len, doc_shingles)),
                list(map(xxhash.xxh3_128_digest, doc_shingles)),
                nulls,
                nulls,
            ]
        if counts.any():
            stripes = [
                pa.compress(stripe, "zstd", asbytes=True)
                for stripe in counts.reshape(SKETCH_STRIPES, -1)
            ]
            yield [*[pa.nulls(SKETCH_STRIPES)] * 3, np.arange(SKETCH_STRIPES), stripes]

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, stripe int, counts binary"
    stats, total_shingles = materialize_and_measure(
        map_batches(texts, count_shingles, schema), F.zeroifnull(F.sum("n_shingles"))
    )
    hot_threshold = max(LEAST_COMMON_COUNT, 2 * total_shingles // SKETCH_SLOTS)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = defaultdict(lambda: np.zeros(STRIPE_SLOTS, np.int64))
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values()):
                totals[stripe] += np.frombuffer(
                    pa.decompress(counts, 4 * STRIPE_SLOTS, "zstd"), np.uint32
                )
        yield [
            list(totals),
            [
                np.frexp(total // hot_threshold)[1].astype(np.uint8).tobytes()
                for total in totals.values()
            ],
        ]

    stripes = (
        stats.filter("stripe IS NOT NULL")
        .select("stripe", "counts")
        .repartition("stripe")
    )
    sketch = np.zeros((SKETCH_STRIPES, STRIPE_SLOTS), np.uint8)
    for stripe, levels in map_batches(
        stripes, merge_stripes, "stripe int, heat binary"
    ).collect():
        sketch[stripe] = np.frombuffer(levels, np.uint8)
    doc_stats = stats.filter("stripe IS NULL").drop("stripe", "counts")
    return doc_stats, texts.sparkSession.sparkContext.broadcast(sketch.ravel())


def assign_tiles(
    texts: DataFrame, similarity: Similarity, sketch: Broadcast
) -> DataFrame:
    """Return the members of all tiles, with columns ``tile``, ``doc_id``, ``size``, ``rest`` and ``tail``.

    Two similar sets share a tile in which their overlap is at most the smaller ``rest`` plus the larger ``tail``.
    """
    # The sketch bounds the counts of non-hot shingles. Hot ones are salted by doc_id to avoid skew and ranked by heat.
    tile_window = Window.partitionBy(
        "shingle", "band", F.expr("if(heat > 0, doc_id, 0)")
    )
    counted = _build_band_candidates(texts, similarity, sketch).withColumn(
        "crowd", F.count("*").over(tile_window)
    )
    shared_shingles = counted.filter("heat > 0 OR crowd > 1").withColumn(
        "crowd", F.expr("if(heat > 0, 0, crowd)")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("heat"), F.desc("crowd"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window)
    ).drop("heat", "crowd")
    postings = materialize(
        ranked.filter(f"100 * (rest + tail) >= {similarity.percent:d} * size")
    )

    # Duplicate documents share most of their tiles. Deriving the id from a tile's members deduplicates those tiles.
    tile_id = F.xxhash64(
        "band",
        F.count("*"),
        F.min("doc_id"),
        F.max("doc_id"),
        F.bit_xor(F.xxhash64("doc_id")),
    )
    tiles = postings.groupBy("shingle", "band").agg(
        F.when(F.min("doc_id") < F.max("doc_id"), tile_id).alias("tile"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("tail").alias("longest_tail"),
    )
    rest, size = F.col("rest"), F.col("size")
    # Apart from rounding, the bound is easiest to meet with the smallest or the largest member.
    may_match = similarity.holds(
        rest + F.col("tail"), size + F.col("smallest")
    ) | similarity.holds(rest + F.col("longest_tail") + 1, size + F.col("largest"))
    members = (
        MaterializedTable(tiles.filter("tile IS NOT NULL"))
        .join_to(postings, ["shingle", "band"], "inner")
        .filter(may_match)
    )
    return members.groupBy("tile", "doc_id", "size", "tail").agg(
        F.max("rest").alias("rest")
    )


def _build_band_candidates(
    texts: DataFrame, similarity: Similarity, sketch: Broadcast
) -> DataFrame:
    """Emit prefix shingles per band. Band ``b`` holds sizes in [2^b, 2^(b+1)) and larger sets that may match them."""

    def extract_prefixes(batch: pa.RecordBatch) -> list:
        prefixes = [np.empty(0, np.int64)]
        metadata = [(0, 0, 0, 0)]
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], similarity.words)
        ):
            if size := len(shingles):
                sorted_shingles = shingles[
                    np.argsort(
                        sketch.value[shingles & (SKETCH_SLOTS - 1)], kind="stable"
                    )
                ]
                min_overlap = similarity.least_overlap(size)
                for band in range(min_overlap.bit_length() - 1, size.bit_length()):
                    min_prefix_overlap = ((100 - similarity.percent) << band) // 100 + 1
                    suffix_length = max(min_overlap - min_prefix_overlap, 0)
                    prefixes.append(sorted_shingles[: size - suffix_length])
                    metadata.append((band, doc_id, size, suffix_length))
        prefix_shingles = np.concatenate(prefixes)
        metadata_columns = np.repeat(
            np.array(metadata, np.int64).T, list(map(len, prefixes)), axis=1
        )
        return [
            prefix_shingles,
            sketch.value[prefix_shingles & (SKETCH_SLOTS - 1)],
            *metadata_columns,
        ]

    schema = (
        "shingle bigint, heat int, band int, doc_id bigint, size bigint, tail bigint"
    )
    return map_texts(texts.filter("doc_id IS NOT NULL"), extract_prefixes, schema)
