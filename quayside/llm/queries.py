"""Predefined corpus jobs over a dataset directory. Each takes ``(spark, data_dir)`` and processes its full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    licenses,
    packing,
    pii,
    pii_patterns,
    quality,
    token_files,
    toxicity,
    warc,
)
from quayside.llm.shingles import Similarity
from quayside.llm.tokens import tokenizer_file
from quayside.plans.dataset import read
from quayside.scratch import allocate_scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_VOCABULARY = "byte_bpe_50k.json"
STORAGE_END_ID = 2

# DuckDB reference queries for two of the jobs, over views named after the tables. Tests compare them with the Spark output.
EXACT_DUPLICATE_GROUPS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM texts WINDOW copies AS (PARTITION BY content)
"""
BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
                   UNION ALL SELECT 'item', item_id, text FROM benchmark),
    lowered AS (SELECT kind, id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
                FROM texts),
    split AS (SELECT kind, id, regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
              FROM lowered),
    docs AS (SELECT id AS doc_id, words FROM split WHERE kind = 'doc'),
    items AS (SELECT id AS item_id, words, least(len(words), 13) AS n FROM split WHERE kind = 'item'),
    windows AS (SELECT item_id, n, words[i:i + n - 1] AS run
                FROM items, unnest(range(1, len(words) - n + 2)) AS starts(i) WHERE n > 0),
    runs AS (SELECT doc_id, i, words[i:i + n - 1] AS run
             FROM docs, (SELECT DISTINCT n FROM windows), unnest(range(1, len(words) - n + 2)) AS starts(i)),
    hits AS (SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
             FROM runs JOIN windows USING (run), unnest(range(i, i + n)) AS places(place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           coalesce(20 * n_hit >= len(words), false) AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token IDs."""
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_file(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_layout(read(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token IDs to ORC, then read them back and return each document's offset, token count and checksum."""
    output_dir = allocate_scratch_folder(spark)
    vocabulary = tokenizer_file(STORAGE_VOCABULARY)
    token_files.write_token_files(
        read(spark, data_dir, "documents"), output_dir, vocabulary, STORAGE_END_ID
    )
    stored = token_files.read_stripes(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    groups = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and score all documents."""
    docs = read(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, using ``source`` as the host and ``lang`` as the path."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(docs, training_labels(spark, data_dir))
    return quality.score_quality(
        docs, model, F.col("source"), F.col("lang")
    ).withColumn("held_out", held_out())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, if any."""
    detections = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return detections.withColumn("licenses", F.array_join("licenses", ","))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, look up each URL in the capture index and return the matching records' metadata."""
    pages = read(spark, data_dir, "pages")
    archive_dir = allocate_scratch_folder(spark)
    warc.write_archives(pages, archive_dir)
    records = warc.read_pages(pages.select("url"), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-type counts and a digest computed from the regex matches only."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = pii.find_pii(read(spark, data_dir, "documents"), pii.fit_pii())
    detections = detections.withColumn(
        "matched", F.expr("filter(spans, span -> NOT span.learned)")
    )
    count_exprs = [
        f"bigint(size(filter(matched, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in pii_patterns.KINDS
    ]
    digest = F.sha2(serialize_spans(F.col("matched")), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(F.expr, count_exprs),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )
