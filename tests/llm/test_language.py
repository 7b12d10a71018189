import base64
import random
import re
from collections import Counter

import pytest

from ratewright.llm.language import (
    identify_languages,
    filter_identified_languages,
    learn_profiles,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents

SAMPLES = {
    "de": "Die Katze schläft auf dem warmen Ofen und der Hund wartet draußen vor der Tür.",
    "en": "The cat sleeps on the warm stove while the dog is waiting outside the door.",
    "es": "El gato duerme sobre la estufa caliente y el niño espera fuera de la puerta.",
}


def top_ngrams(text, limit):
    counts = Counter(
        ngram
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
        if (ngram := f" {word} "[start : start + n]) != " "
    )
    return sorted(counts.items(), key=lambda item: (-item[1], len(item[0]), item[0]))[
        :limit
    ]


def brute_force(text, profile_size, text_size):
    text_profile = top_ngrams(text, text_size)
    distances = {}
    for language, sample in SAMPLES.items():
        ranks = {
            ngram: rank
            for rank, (ngram, _) in enumerate(top_ngrams(sample, profile_size))
        }
        distances[language] = sum(
            (
                abs(ranks[ngram] - sum(n > count for _, n in text_profile))
                if ngram in ranks
                else profile_size
            )
            for ngram, count in text_profile
        )
    nearest = min(distances, key=distances.get)
    return nearest, pytest.approx(
        1 - distances[nearest] / (profile_size * len(text_profile))
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, language, "a") for language, text in SAMPLES.items()]
    invalid_rows = [(2, "qqq", None, "a"), (3, None, "fr", "a"), (4, "123", "it", "a")]
    return learn_profiles(documents(spark, rows + invalid_rows), size=100, text_size=30)


@pytest.mark.parametrize(
    "text, language",
    [
        ("der Hund schläft", "de"),
        ("THE warm dog, 12 cats!", "en"),
        ("la puerta del gato", "es"),
    ],
)
def test_out_of_place_distance_matches_brute_force(profiles, text, language):
    assert profiles.languages == ["de", "en", "es"]
    assert profiles.identify(text) == brute_force(text, 100, 30)
    assert profiles.identify(text)[0] == language


def test_identification_uses_full_text(profiles):
    assert profiles.identify(SAMPLES["de"] * 2000 + SAMPLES["es"] * 9000)[0] == "es"


def test_coverage_is_fraction_of_ngram_occurrences_in_profile(profiles):
    for language, sample in SAMPLES.items():
        covered, total = (
            sum(n for _, n in top_ngrams(sample, limit)) for limit in (100, None)
        )
        assert profiles.coverage[language] == pytest.approx(covered / total)


def test_filter_drops_only_noise_and_unknown_languages(spark, small):
    docs = spark.read.parquet(f"{small.path}/documents.parquet")
    noise = random.Random(0).randbytes(600)
    unknown_texts = [
        base64.b64encode(noise).decode(),
        noise.hex(),
        "Kissa nukkuu lämpimän uunin päällä ja koira odottaa ulkona oven edessä.",
        "Kot śpi na ciepłym piecu, a pies czeka na zewnątrz przed drzwiami.",
    ]
    corpus_profiles = learn_profiles(docs)
    assert (
        filter_identified_languages(
            documents(spark, enumerate(unknown_texts)), corpus_profiles
        ).collect()
        == []
    )
    assert filter_identified_languages(docs, corpus_profiles).count() == docs.count()


def test_filter_keeps_language_with_large_character_set_despite_low_scores(spark):
    # Synthetic text: Han characters sampled from a power-law distribution.
    rng = random.Random(0)
    chars = [chr(0x4E00 + n) for n in range(5000)]
    weights = [1 / (n + 1) for n in range(len(chars))]
    texts = ["".join(rng.choices(chars, weights, k=80)) for _ in range(200)]
    docs = documents(spark, [(n, text, "zh", "a") for n, text in enumerate(texts)])
    corpus_profiles = learn_profiles(docs)
    assert max(corpus_profiles.identify(text)[1] for text in texts) < 0.4
    assert filter_identified_languages(docs, corpus_profiles).count() == len(texts)


def test_handles_edge_case_rows(spark, profiles):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, "12 ² ½ _ !"), (2, "Привет"), (3, SAMPLES["en"])]
    )
    actual = identify_languages(docs, profiles).collect()
    assert len(actual) == docs.count() and all(0 <= row.score <= 1 for row in actual)
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        None,
        1,
        9001,
        9002,
        9003,
    }
    assert [(row.lang_pred, row.score) for row in actual if row.doc_id == 2] == [
        ("de", 0)
    ]
    filtered_df = filter_identified_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, 3, 9001, 9002} == {3}


def test_handles_empty_input(spark, profiles):
    empty_df = documents(spark, [])
    assert learn_profiles(empty_df).identify("words") == ("und", 0)
    assert identify_languages(empty_df, profiles).collect() == []
