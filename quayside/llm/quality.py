"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. Its probabilities are aggregated by path and host, and a nested ANOVA
over the corpus estimates the between-path and between-host variances. Each host's posterior is shrunk toward the
global mean and each path's toward its host's, with stronger shrinkage for smaller groups (Jewell's hierarchical
credibility model, 1975). The path posterior then replaces the global prior in each document's odds.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_texts, select_texts
from quayside.llm.joins import MaterializedTable
from quayside.llm.learning import sample_labelled_docs
from quayside.llm.text_signals import SIGNALS, compute_text_signals
from quayside.scratch import materialize

THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
NUM_KNOTS = 9
L2_PENALTY = 0.1
NEWTON_STEPS = 12
# Clip priors away from 0 and 1 so that the text always affects the score.
PRIOR_LIMIT = 0.01


class QualityModel(NamedTuple):
    """Logistic regression that is piecewise linear in each signal, with ``knots`` at the signal's quantiles."""

    knots: np.ndarray
    weights: np.ndarray

    def design(self, signals: np.ndarray) -> np.ndarray:
        ramps = (signals[:, None, :] - self.knots[:-1]) / np.maximum(
            np.diff(self.knots, axis=0), 1e-9
        )
        return np.column_stack(
            [
                np.ones(len(signals)),
                ramps.clip(0, 1).reshape(len(signals), len(self.weights) - 1),
            ]
        )


class SitePrior(NamedTuple):
    """Mean corpus quality and its within-path, between-path (within a host) and between-host variance components."""

    mean: float
    within: float
    paths: float
    hosts: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``quality``). With none, the model predicts 0.5."""

    def extract_features(batch: pa.RecordBatch) -> list:
        return [batch["label"], *compute_text_signals(batch["text"]).T]

    sample = sample_labelled_docs(docs, labels, "quality", max_examples)
    features = map_texts(
        sample,
        extract_features,
        ", ".join(f"{name} double" for name in ["label", *SIGNALS]),
    )
    # Reapply the limit because duplicate IDs could exceed it. Sorting also makes the fit deterministic.
    table = (
        features.orderBy(F.xxhash64(*features.columns)).limit(max_examples).toArrow()
    )
    targets = table["label"].to_numpy()
    signals = np.column_stack([table[name].to_numpy() for name in SIGNALS])
    knots = np.quantile(
        signals if len(targets) else np.zeros((1, len(SIGNALS))),
        np.linspace(0, 1, NUM_KNOTS),
        axis=0,
    )
    model = QualityModel(knots, np.zeros(1 + (NUM_KNOTS - 1) * len(SIGNALS)))
    design = model.design(signals)
    weights = model.weights
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + L2_PENALTY * weights
        )
    return model


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without 'www.' and its top-level directory. Both are null for a malformed URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each row from its text and site. See ``with_site_posteriors`` for the output columns.

    ``kept`` is true if ``score`` is at least ``threshold``. Texts with no words are never kept.
    """

    def classify(batch: pa.RecordBatch) -> list:
        signals = compute_text_signals(batch["text"])
        log_odds = np.where(
            signals[:, SIGNALS.index("words")] > 0,
            model.design(signals) @ model.weights,
            -np.inf,
        )
        return [batch["doc_id"], batch["host"], batch["path"], log_odds]

    texts = select_texts(
        docs, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    predictions = materialize(
        map_texts(
            texts, classify, "doc_id bigint, host string, path string, log_odds double"
        )
    )
    return with_site_posteriors(predictions).withColumn(
        "kept", F.col("score") >= threshold
    )


def with_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Adjust any classifier's ``log_odds`` using the scores of other documents with the same ``host`` and ``path``.

    Returns ``doc_id`` and four probabilities: ``text_score`` (classifier only), ``host_posterior``,
    ``path_posterior`` (leave-one-out, to avoid counting the document twice) and the final ``score``.
    Rows with a null host fall back to the global mean. A null path is treated as a separate path within its host.
    """
    scored = predictions.withColumn("text_score", _sigmoid(F.col("log_odds")))
    by_path = scored.filter("host IS NOT NULL").groupBy("host", "path")
    moments = (
        "double(count(*)) AS n",
        "sum(text_score) AS total",
        "sum(text_score * text_score) AS squares",
    )
    path_stats = materialize(by_path.agg(*map(F.expr, moments)))
    prior = estimate_prior(path_stats)

    # Weight each path's contribution to its host by the precision (inverse variance) of its mean.
    path_stats = path_stats.withColumn(
        "weight", 1 / (prior.paths + prior.within / F.col("n"))
    )
    path_stats = path_stats.withColumn("vote", F.expr("weight * total / n"))
    host_stats = MaterializedTable(
        path_stats.groupBy("host").agg(
            F.sum("weight").alias("weights"), F.sum("vote").alias("votes")
        )
    )

    def shrink_to_prior(weighted_sum: Column, total_weight: Column) -> Column:
        return (prior.mean + prior.hosts * weighted_sum) / (
            1 + prior.hosts * total_weight
        )

    other_weights = F.expr("weights - weight")
    site_stats = host_stats.join_to(path_stats, ["host"]).select(
        "host",
        "path",
        "n",
        "total",
        shrink_to_prior(F.col("votes"), F.col("weights")).alias("host_posterior"),
        shrink_to_prior(F.expr("votes - vote"), other_weights).alias("expected"),
        (prior.paths + prior.hosts / (1 + prior.hosts * other_weights)).alias("doubt"),
    )
    path_posterior = (
        prior.within * F.col("expected") + F.expr("doubt * (total - text_score)")
    ) / (prior.within + F.expr("doubt * (n - 1)"))
    enriched = (
        MaterializedTable(site_stats)
        .join_to(scored, ["host", "path"])
        .withColumn("path_posterior", path_posterior)
    )
    enriched = enriched.fillna(prior.mean, ["host_posterior", "path_posterior"])
    score = _sigmoid(
        F.col("log_odds")
        + _log_odds(F.col("path_posterior"))
        - _log_odds(F.lit(prior.mean))
    )
    return enriched.select(
        "doc_id", "text_score", "host_posterior", "path_posterior", score.alias("score")
    )


def estimate_prior(path_stats: DataFrame) -> SitePrior:
    """Estimate the prior by the method of moments from each path's ``n``, ``total`` and ``squares``.

    Variance components that cannot be estimated default to 0, except ``within``, which is always positive.
    """
    host_aggs = (
        "count(*) AS paths",
        "sum(n) AS docs",
        "sum(total) AS total",
        "sum(squares) AS squares",
    )
    host_aggs += ("sum(total * total / n) AS by_path", "sum(n * n) AS n_squared")
    host_stats = path_stats.groupBy("host").agg(*map(F.expr, host_aggs))
    terms = {name: name for name in host_stats.columns[1:]}
    terms |= {
        "hosts": "1",
        "by_host": "total * total / docs",
        "nested": "n_squared / docs",
        "large": "docs * docs",
    }
    sums = host_stats.agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    ).first()
    if not sums.docs:
        return SitePrior(0.5, 1.0, 0.0, 0.0)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares / dof, 0.0) if dof > 1e-9 else 0.0

    if sums.docs > sums.paths:
        within_var = estimate_variance(
            sums.squares - sums.by_path, sums.docs - sums.paths
        )
    elif sums.docs > sums.hosts:
        within_var = estimate_variance(
            sums.squares - sums.by_host, sums.docs - sums.hosts
        )
    else:
        within_var = estimate_variance(
            sums.squares - sums.total**2 / sums.docs, sums.docs - 1
        )
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.docs - sums.nested,
    )
    noise = (sums.hosts - 1) * within_var + (
        sums.nested - sums.n_squared / sums.docs
    ) * path_var
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.docs - noise,
        sums.docs - sums.large / sums.docs,
    )
    return SitePrior(sums.total / sums.docs, max(within_var, 1e-6), path_var, host_var)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _log_odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(PRIOR_LIMIT)), F.lit(1 - PRIOR_LIMIT)
    )
    return F.log(clipped / (1 - clipped))
