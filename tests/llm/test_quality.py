import math
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.quality import (
    estimate_prior,
    fit_quality,
    score_quality,
    parse_host_and_path,
    with_site_posteriors,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
    words,
)
from tests.support import row_multiset, make_df


def labels(spark, *rows):
    return make_df(spark, "doc_id bigint, quality int", *rows)


def test_separates_junk_from_prose_on_held_out_documents(spark):
    rng = random.Random(16)
    junk_generators = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(sorted(tokens[:5] * 20)),
    ]
    texts = [
        (
            random_text(rng, rng.randint(20, 300))
            if n % 3
            else rng.choice(junk_generators)(words(rng, 80))
        )
        for n in range(600)
    ]
    model = fit_quality(
        make_numbered_documents(spark, texts),
        labels(spark, *((n, int(n % 3 > 0)) for n in range(400))),
        300,
    )
    scores = collect_by_id(
        score_quality(
            make_numbered_documents(spark, texts),
            model,
            F.col("doc_id") % 7,
            F.col("doc_id") % 2,
        )
    )
    assert sum(scores[n].kept == (n % 3 > 0) for n in range(400, 600)) >= 198


def test_site_posteriors_shift_borderline_scores_by_strength_of_evidence(spark):
    rng = random.Random(17)
    sites = [
        ("good", "a", 200, 0.95),
        ("good", "b", 200, 0.95),
        ("good", "forum", 200, 0.5),
        ("bad", "a", 200, 0.05),
    ]
    sites += [("bad", "b", 200, 0.05), ("sparse", "a", 1, 0), ("bad", "new", 0, 0)]
    sites += [("new", None, 0, 0), (None, "a", 9, 0)]
    rows = [
        (-1, host, path, 6.0 if rng.random() < rate else -6.0)
        for host, path, n, rate in sites
        for _ in range(n)
    ]
    rows += [
        (doc_id, host, path, 0.0) for doc_id, (host, path, _, _) in enumerate(sites)
    ]
    scores = collect_by_id(
        with_site_posteriors(
            make_df(
                spark, "doc_id bigint, host string, path string, log_odds double", *rows
            )
        )
    )
    good, _, forum, bad, _, sparse, new_path, new_host, no_host = (
        scores[doc_id].score for doc_id in range(len(sites))
    )
    assert bad < 0.1 and good > 0.9 and bad < new_path < sparse < 0.45
    assert forum == pytest.approx(0.5, abs=0.1)
    assert [new_host, no_host] == pytest.approx([0.5, 0.5])


def test_estimate_prior_recovers_simulated_mean_and_variances(spark):
    rng, path_stats = random.Random(18), []
    for host in range(1500):
        host_mean = rng.gauss(0.5, 0.1)
        for _ in range(rng.randint(1, 5)):
            mean = rng.gauss(host_mean, 0.05)
            values = [rng.gauss(mean, 0.2) for _ in range(rng.randint(1, 30))]
            path_stats.append(
                (
                    str(host),
                    float(len(values)),
                    sum(values),
                    sum(value**2 for value in values),
                )
            )
    mean, *variances = estimate_prior(
        make_df(
            spark, "host string, n double, total double, squares double", *path_stats
        )
    )
    assert [mean, *map(math.sqrt, variances)] == pytest.approx(
        [0.5, 0.2, 0.05, 0.1], rel=0.1
    )


def test_parses_host_and_path_from_urls(spark):
    urls_df = make_df(
        spark,
        "url string",
        *zip(["https://WWW.A.example/news/1?x", "http://b.example/1", "a b", None])
    )
    expected = [("a.example", "news"), ("b.example", ""), (None, None), (None, None)]
    assert row_multiset(
        urls_df.select(*parse_host_and_path(F.col("url")))
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "known", [[], [(4, 1)], [(1, 0), (6, 1), (6, 1), (7, None), (None, 1), (5, 9)]]
)
def test_handles_edge_case_rows_and_labels(spark, known):
    docs_df = make_edge_case_documents(spark)
    scores = score_quality(
        docs_df,
        fit_quality(docs_df, labels(spark, *known)),
        F.col("tile"),
        F.col("size"),
    ).collect()
    assert row_multiset(row[:1] for row in scores) == row_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores) and not any(
        row.kept for row in scores if row.doc_id in (1, 2, 3)
    )


def test_handles_empty_input(spark):
    model = fit_quality(documents(spark), labels(spark, (1, 1)))
    assert (
        score_quality(documents(spark), model, F.lit("host"), F.lit("path")).count()
        == 0
    )
