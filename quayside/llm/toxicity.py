"""A toxicity classifier that averages a text's subword embeddings and feeds them to a linear softmax layer.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Subwords are words and their character
n-grams, so an unseen misspelling shares most of its embeddings with the original word. Only discriminative subwords
are embedded and included in the average; otherwise a long text would dilute the signal from a single slur.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    bounds_of,
    map_batches,
    map_texts,
    bounds_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    sorted_distinct,
    slice_text_batches,
    select_texts,
    sanitize_text,
)
from quayside.llm.learning import (
    Adam,
    sample_labelled_docs,
    log_sum_exp,
    sum_rows_by_group,
)
from quayside.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    Words,
    ngram_hashes,
    split_words,
)
from quayside.scratch import materialize_and_measure

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TRAINING_SUBWORDS = 8_000_000
MOST_USES_PER_TEXT, LEAST_LIFT = 4, 10
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
DIMENSIONS = 8
STEPS = 800
BATCH_EXAMPLES = 192
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.05
# Fraction of subwords dropped in each training step, so that no prediction depends on a single spelling.
DROPOUT = 0.2

# Symbols used as letter substitutes, such as '!', '$', '*' and '@', are not separators.
_WORD_SEPARATORS = WHITE_SPACE + b'.,;:?"()[]{}<>|/'
_FILTER_BITS = 22


class ToxicityModel(NamedTuple):
    """``vectors`` has an embedding per hash in the sorted ``vocabulary``, plus a final bias row used in every bag."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    output: np.ndarray

    def predict(
        self, text_ids: np.ndarray, subword_ids: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's class probabilities, mean embedding and bag size, given (text, subword) index pairs."""
        bag_sizes = np.bincount(text_ids, minlength=n_texts)[:, None] + 1
        mean_embeddings = (
            sum_rows_by_group(text_ids, self.vectors[subword_ids], n_texts)
            + self.vectors[-1]
        ) / bag_sizes
        logits = mean_embeddings @ self.output
        return (
            np.exp(logits - log_sum_exp(logits, 1)[:, None]),
            mean_embeddings,
            bag_sizes,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_training_subwords: int = MAX_TRAINING_SUBWORDS,
) -> ToxicityModel:
    """Train a classifier on a sample of at most ``max_examples`` rows from ``labels`` (``doc_id``, ``toxic``).

    Subwords are counted and selected on the executors. The subword bags are then downsampled to about
    ``max_training_subwords`` if needed, and collected. With no examples, the model classifies nothing as toxic.
    """
    examples, (n_clean, n_toxic) = materialize_and_measure(
        _deduplicate_examples(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
        ),
        F.array(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)),
    )
    vocabulary = _select_toxic_subwords(examples, n_clean, n_toxic)

    def build_bags(batch: pa.RecordBatch) -> list:
        text_ids, subword_ids = _build_subword_bags(_words(batch["text"]), vocabulary)
        offsets = np.searchsorted(text_ids, np.arange(batch.num_rows + 1))
        return [
            batch["lot"],
            batch["label"],
            pa.ListArray.from_arrays(offsets.astype(np.int32), subword_ids),
        ]

    bags = map_texts(examples, build_bags, "lot bigint, label int, rows array<int>")
    bags, n_subwords = materialize_and_measure(
        bags, F.zeroifnull(F.sum(F.size("rows")))
    )
    sample_fraction = max_training_subwords / max(n_subwords, 1)
    table = bags.filter(
        F.pmod(F.xxhash64("lot"), F.lit(2**32)) < sample_fraction * 2**32
    ).toArrow()
    table = table.sort_by([("lot", "ascending"), ("label", "ascending")])
    subword_lists = table["rows"].combine_chunks()
    targets = table["label"].to_numpy()
    return _train(
        vocabulary,
        subword_lists.offsets.to_numpy(),
        subword_lists.values.to_numpy(),
        targets,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic. Empty texts are scored too."""
    return select_texts(docs).select(
        "doc_id", _make_scorer(docs, model)("text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, without a shuffle."""
    return docs.filter(_make_scorer(docs, model)(sanitize_text()) < threshold)


def _make_scorer(
    docs: DataFrame, model: ToxicityModel
) -> Callable[[Column | str], Column]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(*broadcast_model.value)
        scores = [np.empty(0)]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            probabilities, _, _ = local_model.predict(
                *_build_subword_bags(_words(batch["text"]), local_model.vocabulary),
                batch.num_rows,
            )
            scores.append(probabilities[:, 1])
        return pa.array(np.concatenate(scores))

    return score


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _WORD_SEPARATORS)


def _hash_subwords(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, word codes) for the distinct words, then for their character n-grams of each length."""
    codes = np.arange(len(words.vocabulary))
    yield words._replace(codes=codes).hashes(), codes
    padded_words = pc.binary_join_element_wise(
        "<", words.vocabulary.cast(pa.string()), ">", ""
    )
    code_points = np.frombuffer(
        to_byte_buffer(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_to_word = bounds_to_segment_ids(
        bounds_of(pc.utf8_length(padded_words).to_numpy())
    )
    ngrams = ngram_hashes(code_points, SHORTEST_GRAM - 1)
    for length in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        ngrams = (ngrams[:-1] + code_points[length - 1 :]) * HASH_MULTIPLIER
        within_word = np.flatnonzero(
            char_to_word[: len(ngrams)] == char_to_word[length - 1 :]
        )
        yield ngrams[within_word], char_to_word[within_word]


def _build_subword_bags(
    words: Words, vocabulary: np.ndarray, subword_groups: Iterable[tuple] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, subword) index pairs sorted by text, one for each distinct word that contains the subword.

    ``subword_groups`` restricts the lookup to a subset of the output of ``_hash_subwords``.
    """
    shift = np.uint64(64 - _FILTER_BITS)
    stride = max(len(vocabulary), len(words.vocabulary), 1)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[vocabulary >> shift] = True
    pairs = []
    for hashes, codes in subword_groups or _hash_subwords(words):
        candidates = np.flatnonzero(prefilter[hashes >> shift])
        subword_ids = np.minimum(
            np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
        )
        pairs.append(
            (codes[candidates] * stride + subword_ids)[
                vocabulary[subword_ids] == hashes[candidates]
            ]
        )
    codes, subword_ids = np.divmod(sorted_distinct(np.concatenate(pairs)), stride)
    subwords_per_word = np.bincount(codes, minlength=len(words.vocabulary))
    text_word_pairs = (bounds_to_segment_ids(words.bounds) * stride + words.codes)[
        subwords_per_word[words.codes] > 0
    ]
    text_ids, codes = np.divmod(sorted_distinct(text_word_pairs), stride)
    bag_subword_ids = subword_ids[
        concat_ranges(bounds_of(subwords_per_word)[codes], subwords_per_word[codes])
    ]
    return np.repeat(text_ids, subwords_per_word[codes]), bag_subword_ids


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate the examples of each label by minimum trigram hash, then by maximum trigram hash (``lot``).

    Otherwise every rare word in a heavily duplicated text would appear discriminative.
    """

    def compute_dedup_keys(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        hashes_by_text = np.split(words.hashes(), words.bounds[1:-1])
        trigrams = [
            ngram_hashes(hashes, min(len(hashes), 3)).view(np.int64)
            for hashes in hashes_by_text
        ]
        return [
            list(map(np.min, trigrams)),
            list(map(np.max, trigrams)),
            batch["label"],
            batch["text"],
        ]

    keyed_examples = map_texts(
        sample, compute_dedup_keys, "least bigint, lot bigint, label int, text string"
    )
    deduplicated = (
        keyed_examples.groupBy("least", "label")
        .agg(F.min(F.struct("lot", "text")).alias("one"))
        .select("label", "one.*")
    )
    return deduplicated.groupBy("lot", "label").agg(F.min("text").alias("text"))


def _select_toxic_subwords(
    examples: DataFrame, n_clean: int, n_toxic: int
) -> np.ndarray:
    """Return the sorted hashes of subwords that are significantly more frequent in toxic examples.

    The test uses document frequency. With few labels, the number of distinct words per text that contain the subword
    is also evidence, but occurrences within a text are not independent, so it counts only if the lift is large.
    """

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            words = _words(batch["text"])
            # Process one n-gram length at a time: all subwords together need over 100 times the memory of their texts.
            for hashes, codes in _hash_subwords(words):
                unique_hashes = sorted_distinct(hashes)
                text_ids, subword_ids = _build_subword_bags(
                    words, unique_hashes, [(hashes, codes)]
                )
                pairs, term_freq = np.unique_counts(
                    subword_ids * batch.num_rows + text_ids
                )
                subword_ids, text_ids = np.divmod(pairs, batch.num_rows)
                term_freq, labels = (
                    np.minimum(term_freq, MOST_USES_PER_TEXT),
                    batch["label"].to_numpy()[text_ids],
                )
                sums = (
                    np.bincount(subword_ids, weights, len(unique_hashes))
                    for weights in (None, labels, term_freq, term_freq * labels)
                )
                yield [unique_hashes.view(np.int64), *sums]

    count_columns = ["texts", "toxic_texts", "uses", "toxic_uses"]
    counts = map_batches(
        examples,
        count_subwords,
        ", ".join(f"{name} bigint" for name in ["subword", *count_columns]),
    )
    counts = counts.groupBy("subword").agg(
        *(F.sum(name).cast("double").alias(name) for name in count_columns)
    )
    totals = F.array(*(F.zeroifnull(F.sum(name)) for name in ("uses", "toxic_uses")))
    counts, (n_terms, n_toxic_terms) = materialize_and_measure(counts, totals)
    doc_freq, toxic_doc_freq, term_freq, toxic_term_freq = map(F.col, count_columns)
    doc_g_stat = _one_sided_g_statistic(
        toxic_doc_freq, doc_freq, n_toxic, n_clean + n_toxic
    )
    term_g_stat = _one_sided_g_statistic(
        toxic_term_freq, term_freq, n_toxic_terms, n_terms
    )
    has_min_lift = (
        toxic_term_freq * (n_terms - n_toxic_terms)
        >= LEAST_LIFT * (term_freq - toxic_term_freq) * n_toxic_terms
    )
    # Correct for multiple comparisons: more examples mean more subwords that appear significant by chance.
    g_threshold = 2 * math.log1p(n_clean + n_toxic)
    significant = counts.filter(
        (doc_g_stat > g_threshold + 4)
        | (has_min_lift & (term_g_stat > g_threshold + 10))
    )
    return np.sort(
        significant.select("subword").toArrow()["subword"].to_numpy().view(np.uint64)
    )


def _one_sided_g_statistic(
    toxic_count: Column, count: Column, toxic_total: float, total: float
) -> Column:
    """Return the G statistic of a subword's counts against the totals, or null unless its toxic rate is higher."""
    cells = [
        (toxic_count, count * toxic_total),
        (count - toxic_count, count * (total - toxic_total)),
        (toxic_total - toxic_count, (total - count) * toxic_total),
        (
            total - toxic_total - count + toxic_count,
            (total - count) * (total - toxic_total),
        ),
    ]
    g_stat = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(F.try_divide(observed * total, scaled_expected)),
        ).otherwise(0)
        for observed, scaled_expected in cells
    )
    return F.when(toxic_count * total > count * toxic_total, g_stat)


def _train(
    vocabulary: np.ndarray, offsets: np.ndarray, bags: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Jointly fit the embeddings and the softmax layer by minibatch gradient descent on the cross-entropy loss."""
    if not len(labels):
        offsets = np.zeros(2, np.int64)
        labels = np.zeros(1, np.int64)
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        vocabulary,
        np.zeros((len(vocabulary) + 1, DIMENSIONS)),
        rng.normal(0, 0.5, (DIMENSIONS, 2)),
    )
    decay = WEIGHT_DECAY / len(labels)
    embedding_optimizer = Adam(model.vectors)
    output_optimizer = Adam(model.output)
    for step in range(STEPS):
        batch = rng.choice(len(labels), min(BATCH_EXAMPLES, len(labels)), replace=False)
        lengths = offsets[batch + 1] - offsets[batch]
        dropout_mask = rng.random(lengths.sum()) >= DROPOUT
        text_ids = bounds_to_segment_ids(bounds_of(lengths))[dropout_mask]
        subword_ids = bags[concat_ranges(offsets[batch], lengths)[dropout_mask]]
        probabilities, mean_embeddings, bag_sizes = model.predict(
            text_ids, subword_ids, len(batch)
        )
        errors = (probabilities - np.eye(2)[labels[batch]]) / len(batch)
        bag_gradients = errors @ model.output.T / bag_sizes
        gradient = (
            sum_rows_by_group(subword_ids, bag_gradients[text_ids], len(model.vectors))
            + decay * model.vectors
        )
        gradient[-1] = bag_gradients.sum(axis=0)
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        embedding_optimizer.step(gradient, learning_rate)
        output_optimizer.step(
            mean_embeddings.T @ errors + decay * model.output, learning_rate
        )
    return model
