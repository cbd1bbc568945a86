"""Near-duplicate detection using an exact Jaccard self-join on word shingles, followed by connected components.

Documents are bucketed into size-banded tiles (see ``tiles``). Within a tile, the popcount of two hashed bitmaps gives
an upper bound on their overlap, and only the remaining candidate pairs have their sorted arrays intersected. See
Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2017).

Texts with no words and rows with a null id never match. Rows that share an id are treated as
one document, which can match through any of its texts.
"""

import math
from collections.abc import Iterator
from contextvars import copy_context
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, map_texts, select_texts
from quayside.llm.joins import MaterializedTable
from quayside.llm.shingles import (
    Similarity,
    bitmap_of,
    exact_overlap,
    fold_bitmaps,
    overlap_upper_bound,
    shingle_sets,
)
from quayside.llm.tiles import assign_tiles, compute_shingle_stats
from quayside.operators.components import connected_components
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize, materialize_and_measure, scratch_scope

# Large tiles are split into cells of about this many probes by this many members.
CELL_SIDE = 512
PROBES_PER_TILE = 4
AFFORDABLE_COMPARISONS_PER_MEMBER = 16

DEFAULT_SIMILARITY = Similarity(words=5, percent=80)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    doc_stats, roots = _cluster_documents(select_texts(docs), similarity)
    joined = roots.join_to(doc_stats, ["doc_id"])
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    _, roots = _cluster_documents(select_texts(docs), similarity)
    return roots.filter(docs, "left_anti", doc_id=F.col("doc_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each row to its set's representative.

    Pairs have ``left_id < right_id`` and their ``jaccard`` index. The mapping has ``doc_id`` and ``class_id``.
    """
    texts = select_texts(docs)
    doc_stats, shingle_frequencies = compute_shingle_stats(texts, similarity)
    classes = MaterializedTable(
        doc_stats.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"))
    )
    membership = classes.join_to(doc_stats, ["fingerprint"]).selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id"
    )
    representatives = classes.rows.selectExpr("class_id AS doc_id")
    members = materialize(
        assign_tiles(texts, similarity, shingle_frequencies).join(
            representatives, "doc_id", "left_semi"
        )
    )
    sets = _build_member_shingle_sets(members, texts, similarity)
    labelled_members = members.withColumn("component", F.col("doc_id"))
    candidates = _generate_candidate_pairs(
        _find_unresolved_tiles(labelled_members).join_to(
            labelled_members, ["tile"], "inner"
        ),
        sets,
        similarity,
    )
    return _verify(candidates, sets, similarity), membership


def _cluster_documents(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, MaterializedTable]:
    """Return shingle statistics and the component ``root`` of each non-root document. Delete other scratch data."""
    doc_stats, shingle_frequencies = compute_shingle_stats(texts, similarity)
    outer_context = copy_context()
    with scratch_scope(texts.sparkSession):
        return doc_stats, outer_context.run(
            MaterializedTable,
            _find_component_roots(texts, similarity, shingle_frequencies),
        )


def _find_component_roots(
    texts: DataFrame, similarity: Similarity, shingle_frequencies: Broadcast
) -> DataFrame:
    """Find component roots. A large component has quadratically many edges but needs few, so early rounds sample a few
    probes per tile. The final round compares all pairs still in different components, so no connection is missed.
    """
    members, num_members = materialize_and_measure(
        assign_tiles(texts, similarity, shingle_frequencies), F.count("*")
    )
    sets = _build_member_shingle_sets(members, texts, similarity)
    labelled_members = members.withColumn("component", F.col("doc_id"))
    roots = None
    previous_comparisons = math.inf
    for seed in count():
        tiles = _find_unresolved_tiles(labelled_members)
        remaining_comparisons = tiles.rows.agg(
            F.expr("zeroifnull(sum(double(outsiders) * members))")
        ).first()[0]
        should_sample = (
            roots is None
            or AFFORDABLE_COMPARISONS_PER_MEMBER * num_members
            < remaining_comparisons
            < previous_comparisons / 2
        )
        candidates = _generate_candidate_pairs(
            tiles.join_to(labelled_members, ["tile"], "inner"),
            sets,
            similarity,
            seed if should_sample else None,
        )
        new_edges = _verify(candidates, sets, similarity).select("left_id", "right_id")
        edges = materialize(new_edges if roots is None else new_edges.union(roots.rows))
        roots = MaterializedTable(connected_components(edges).toDF("doc_id", "root"))
        previous_comparisons = remaining_comparisons
        if not should_sample:
            return roots.rows
        labelled_members = roots.join_to(members, ["doc_id"]).withColumn(
            "component", F.coalesce("root", "doc_id")
        )


def _build_member_shingle_sets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize bitmaps and sorted shingle arrays, only for documents assigned to at least one tile."""

    def encode_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.words)
        return [
            batch["doc_id"],
            list(map(bitmap_of, sets)),
            [shingles.tobytes() for shingles in sets],
        ]

    member_texts = MaterializedTable(members.select("doc_id").distinct()).join_to_texts(
        texts, ["doc_id"], "left_semi"
    )
    sets = map_texts(
        member_texts, encode_shingles, "doc_id bigint, bitmap binary, shingles binary"
    )
    return materialize(sets.filter("length(shingles) > 0"))


def _find_unresolved_tiles(labelled_members: DataFrame) -> MaterializedTable:
    """Return multi-component tiles, with their largest (``main``) component and least distinctive member (``centre``)."""
    components = labelled_members.groupBy("tile", "component").agg(
        F.count("*").alias("members"),
        F.expr("min(struct(size - tail - rest AS own, doc_id)) AS centre"),
    )
    tiles = components.groupBy("tile").agg(
        F.sum("members").alias("members"),
        F.expr("sum(members) - max(members) AS outsiders"),
        F.expr("max(struct(members, component)).component AS main"),
        F.expr("min(centre).doc_id AS centre"),
    )
    return MaterializedTable(tiles.filter("outsiders > 0"))


def _generate_candidate_pairs(
    members: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    sample_seed: int | None = None,
) -> DataFrame:
    """Return the (``probe_id``, ``member_id``) pairs that pass the size, positional and bitmap filters.

    Every member outside its tile's main component is a probe. With a seed, only the centre and a few sampled members
    are, and each member keeps just two probes: the closest, and the smallest id, on which a dense cluster converges.
    """
    probe_condition = "component != main"
    probe_blocks = f"ceil(outsiders / {CELL_SIDE})"
    if sample_seed is not None:
        uniform_hash = f"pmod(xxhash64(doc_id, {sample_seed:d}), {2**52}) / {2**52}"
        probe_condition = f"doc_id = centre OR ({probe_condition} AND {uniform_hash} * outsiders < {PROBES_PER_TILE})"
        probe_blocks = "1L"
    member_blocks = f"ceil(members / {CELL_SIDE})"
    cell_assignments_sql = f"""inline(concat(
        transform(sequence(1L, {probe_blocks}),
                  i -> struct(i AS x, pmod(hash(doc_id), {member_blocks}) + 1 AS y, false AS probe)),
        transform(if({probe_condition}, sequence(1L, {member_blocks}), array()),
                  i -> struct(pmod(hash(doc_id), {probe_blocks}) + 1 AS x, i AS y, true AS probe))))"""
    cell_members = members.join(
        sets.select("doc_id", "bitmap").hint("merge"), "doc_id"
    ).selectExpr("*", cell_assignments_sql)
    entry = F.struct("probe", "doc_id", "component", "size", "rest", "tail", "bitmap")
    # Cells are CPU-heavy for their size, so set the partition count explicitly to prevent AQE from coalescing them.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (
        cell_members.repartition(num_partitions, "tile", "x", "y")
        .groupBy("tile", "x", "y")
        .agg(F.collect_list(entry))
    )

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            field_arrays = [
                values.to_numpy(zero_copy_only=False)
                for values in batch[0].values.flatten()
            ]
            buffer, num_pairs = [], 0
            for start, end in pairwise(batch[0].offsets.to_pylist()):
                for probe_pairs in _compare_cell(
                    similarity, *(values[start:end] for values in field_arrays)
                ):
                    buffer.append(probe_pairs)
                    num_pairs += len(probe_pairs[0])
                if num_pairs > CELL_SIDE**2:
                    yield list(map(np.concatenate, zip(*buffer)))
                    buffer, num_pairs = [], 0
            if buffer:
                yield list(map(np.concatenate, zip(*buffer)))

    candidates = map_batches(
        cells.drop("tile", "x", "y"),
        compare_cells,
        "probe_id bigint, member_id bigint, closeness double",
    )
    if sample_seed is None:
        return candidates.selectExpr(
            "least(probe_id, member_id) AS probe_id",
            "greatest(probe_id, member_id) AS member_id",
        )
    selected_probes = candidates.groupBy("member_id").agg(
        F.expr("array(min(probe_id), max_by(probe_id, closeness)) AS probes")
    )
    return selected_probes.select(F.explode("probes").alias("probe_id"), "member_id")


def _compare_cell(
    similarity: Similarity,
    is_probe: np.ndarray,
    doc_id: np.ndarray,
    component: np.ndarray,
    size: np.ndarray,
    rest: np.ndarray,
    tail: np.ndarray,
    bitmap: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    bits = fold_bitmaps(bitmap)
    for probe_idx in np.flatnonzero(is_probe):
        positional_bounds = np.minimum(rest, rest[probe_idx]) + np.maximum(
            tail, tail[probe_idx]
        )
        may_match = similarity.holds(
            np.minimum(positional_bounds, np.minimum(size, size[probe_idx])),
            size + size[probe_idx],
        )
        member_indices = np.flatnonzero(
            may_match & ~is_probe & (component != component[probe_idx])
        )
        total_sizes = size[member_indices] + size[probe_idx]
        bitmap_bounds = overlap_upper_bound(
            bits[probe_idx], bits[member_indices], total_sizes
        )
        is_candidate = similarity.holds(bitmap_bounds, total_sizes)
        if is_candidate.any():
            yield np.full(is_candidate.sum(), doc_id[probe_idx]), doc_id[
                member_indices[is_candidate]
            ], (bitmap_bounds / total_sizes)[is_candidate]


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the exact overlap of each distinct candidate pair, and keep those that meet the similarity threshold."""
    pairs = materialize(candidates.distinct())

    def select_shingles(side: str) -> DataFrame:
        aliased = sets.selectExpr(f"doc_id AS {side}_id", f"shingles AS {side}")
        return (
            MaterializedTable(pairs.select(f"{side}_id").distinct())
            .thin_out(aliased, [f"{side}_id"])
            .hint("merge")
        )

    # Use a skew-aware join, as a sampled probe can appear in a very large number of pairs.
    pairs_with_shingles = lookup_join(
        pairs.join(select_shingles("member"), "member_id"),
        select_shingles("probe"),
        ["probe_id"],
        "inner",
    )

    def compute_overlaps(batch: pa.RecordBatch) -> list:
        overlaps = [
            exact_overlap(
                np.frombuffer(probe.as_buffer(), np.int64),
                np.frombuffer(member.as_buffer(), np.int64),
            )
            for probe, member in zip(batch["probe"], batch["member"])
        ]
        return [batch["probe_id"], batch["member_id"], batch["total"], overlaps]

    pairs_with_totals = pairs_with_shingles.withColumn(
        "total", F.expr("(bigint(length(probe)) + length(member)) DIV 8")
    )
    schema = "probe_id bigint, member_id bigint, total bigint, overlap bigint"
    scored_pairs = map_batches(
        pairs_with_totals, lambda batches: map(compute_overlaps, batches), schema
    )
    return scored_pairs.filter(
        similarity.holds(F.col("overlap"), F.col("total"))
    ).selectExpr(
        "least(probe_id, member_id) AS left_id",
        "greatest(probe_id, member_id) AS right_id",
        "overlap / (total - overlap) AS jaccard",
    )
