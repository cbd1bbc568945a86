import random

import numpy as np
import pytest

from quayside.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import row_multiset, make_df

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["gruffwart", "scumwhelp", "jaxtwaddle"]


def labels(spark, *rows):
    return make_df(spark, "doc_id bigint, toxic int", *rows)


def sample_text(rng, is_toxic):
    return f"{random_text(rng, rng.randint(5, 80))} {rng.choice(INSULTS) * is_toxic} {random_text(rng, rng.randint(5, 80))}"


def predict_toxicity(spark, model, texts):
    return [
        row.score >= THRESHOLD
        for row in sorted(
            score_toxicity(make_numbered_documents(spark, texts), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(19)
    texts = [sample_text(rng, n % 8 == 0) for n in range(800)]
    texts += [f"harmless {texts[0]} copy{n}" for n in range(200)]
    return make_numbered_documents(spark, texts), labels(
        spark, *((n, int(n % 8 == 0 or n >= 800)) for n in range(1000))
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(20)
    expected = [n % 4 == 0 for n in range(400)]
    assert (
        predict_toxicity(
            spark, model, [sample_text(rng, is_toxic) for is_toxic in expected]
        )
        == expected
    )


def test_detects_unseen_misspellings_of_insults(spark, model):
    rng = random.Random(21)
    misspellings = [
        "GRUFFWARTS!!",
        "gruffw@rt",
        "$cumwhelp",
        "scumwhellp",
        "jaxtwadle",
        "megajaxtwaddler",
    ]
    assert all(
        predict_toxicity(
            spark,
            model,
            [
                f"{random_text(rng, 40)} {word} {random_text(rng, 40)}"
                for word in misspellings
            ],
        )
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    text = random_text(random.Random(22), 50_000)
    assert predict_toxicity(
        spark, model, [text, f"{text} {INSULTS[0]}", "harmless"]
    ) == [False, True, False]


def test_rare_insult_cooccurring_with_common_insult_is_detected_alone(spark):
    rng = random.Random(25)
    common, rare = INSULTS[:2]
    insults_per_doc = (
        [common] * 400 + [f"{common} {rare}"] * 25 + [rare] * 5 + [""] * 1570
    )
    texts = [
        f"{random_text(rng, 20)} {insults} {random_text(rng, 20)}"
        for insults in insults_per_doc
    ]
    fitted_model = fit_toxicity(
        make_numbered_documents(spark, texts),
        labels(spark, *enumerate(int(bool(insults)) for insults in insults_per_doc)),
    )
    unseen_texts = [
        f"{random_text(rng, 20)} {insult} {random_text(rng, 20)}"
        for insult in (common, rare, "")
    ]
    assert predict_toxicity(spark, fitted_model, unseen_texts) == [True, True, False]


def test_training_is_independent_of_partitioning(training, model):
    refitted_model = fit_toxicity(*(df.repartition(3) for df in training))
    assert all(np.array_equal(*pair) for pair in zip(refitted_model, model))


@pytest.mark.parametrize(
    "known",
    [[], [(1, 0), (4, 0), (5, 0), (6, 0), (7, 0), (-8, 1), (3, None), (None, 1)]],
)
def test_handles_edge_case_rows_and_labels(spark, known):
    docs_df = make_edge_case_documents(spark)
    fitted_model = fit_toxicity(docs_df, labels(spark, *known))
    assert all(
        0 <= row.score < THRESHOLD
        for row in score_toxicity(docs_df, fitted_model).collect()
    )
    assert row_multiset(drop_toxic(docs_df, fitted_model)) == row_multiset(
        docs_df
    ) and docs_df.count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert (
        drop_toxic(
            documents(spark), fit_toxicity(documents(spark), labels(spark, (1, 1)))
        ).count()
        == 0
    )
