import random

import pyarrow as pa
import pytest

from ratewright.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where most toxic text targets one fictional group."""
    rng, rows = random.Random(0), []
    for n in range(900):
        is_toxic = n % 4 == 0
        group = "vorlings" if rng.random() < (0.9 if is_toxic else 0.02) else "tessians"
        insult = rng.choice(["dimwitted", "vile", ""]) if is_toxic else ""
        rows.append(
            (n, f"the {group} are {insult} {random_text(n, 6, 40)}", int(is_toxic))
        )
    labels_df = spark.createDataFrame(
        [(n, is_toxic) for n, _, is_toxic in rows], LABELS_SCHEMA
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


def scores(model, *texts):
    return model.scores(pa.array(texts, pa.string())).to_pylist()


def test_counterfactual_pairing_removes_identity_term_bias(biased):
    terms = ["vorlings tessians quorrim"]
    baseline_model = train_toxicity(
        *biased, TrainingConfig(fairness=0, identity_terms=terms)
    )
    debiased_model = train_toxicity(*biased, TrainingConfig(identity_terms=terms))
    neutral_texts = [f"the {group} are here" for group in terms[0].split()]
    toxic_texts = [f"the {group} are vile" for group in terms[0].split()]

    assert scores(baseline_model, *neutral_texts)[0] > 0.7
    assert (
        max(scores(debiased_model, *neutral_texts)) < 0.2
        and min(scores(debiased_model, *toxic_texts)) > 0.9
    )
    assert (
        max(scores(debiased_model, *neutral_texts))
        - min(scores(debiased_model, *neutral_texts))
        < 0.01
    )


def test_learns_words_and_stems_from_small_sample(biased):
    model = train_toxicity(*biased, TrainingConfig(max_sample_values=4000))
    clean_score, *toxic_scores = scores(
        model, "tessians are", "tessians are VILE!", "tessians are dimwitted"
    )
    assert clean_score < 0.3 < min(toxic_scores)


def test_flags_unseen_forms_of_toxic_stem_but_not_single_homonym(spark):
    # Synthetic data: toxic texts contain three forms of "grux"; some clean texts contain one.
    def make_text(n):
        num_forms = {0: 3, 1: 1}.get(n % 5, 0)
        return " ".join(
            [random_text(n, 8, 40), *(f"grux{form}{n}" for form in range(num_forms))]
        )

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    model = train_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(400)]), labels_df
    )
    toxic_score, *clean_scores = scores(
        model, "gruxing gruxed gruxes", "gruxing " * 3, "agrux bgrux cgrux"
    )
    assert toxic_score > 0.9 and max(clean_scores) < 0.1


def test_handles_edge_case_rows(spark, biased):
    docs, labels_df = biased
    edge_case_df = documents(spark, [*EDGE_CASE_ROWS, (9010, f"{LONG_TEXT} vile")])
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9003, 7),
        (9005, 0),
        (9007, 0),
        (9007, 0),
    ]
    model = train_toxicity(
        docs.union(edge_case_df),
        labels_df.union(spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)),
    )
    actual = score_toxicity(edge_case_df, model).collect()
    score_by_id = dict(actual)
    assert len(actual) == edge_case_df.count() and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (
        score_by_id[9001] == score_by_id[9002] == score_by_id[9003]
        and score_by_id[9010] > 0.3 > score_by_id[9005]
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.09, 0.11), ([0], 0, 0.1), ([1], 0.5, 1)]
)
def test_score_is_constant_with_too_few_labels(spark, labels, low, high):
    docs = documents(spark, [(0, "some words")])
    model = train_toxicity(
        docs, spark.createDataFrame(enumerate(labels), LABELS_SCHEMA)
    )
    assert low < scores(model, "some")[0] == scores(model, None)[0] < high
    assert score_toxicity(docs.limit(0), model).collect() == []
