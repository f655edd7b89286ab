"""Tests for language identification. All pages and URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.language import identify_languages
from skyledger.llm.language_model import fit_language_model

VOCABULARY = {
    "de": "der die das und nicht wetter regen morgen zwischen schön über straße hotel".split(),
    "en": "the and with weather rain tomorrow between beautiful through street which hotel".split(),
    "fr": "le les et avec temps pluie demain entre château rue où été hotel".split(),
}


def make_sentence(language: str, num_words: int = 30, seed: int = 0) -> str:
    return " ".join(Random(seed).choices(VOCABULARY[language], k=num_words))


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    return (
        f"<HTML class=x lang='{declared_lang}'>" if declared_lang else "<html>"
    ) + f"<p>{text}</p></html>"


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return df.withColumns(
        {name: lit("own") for name in ("host", "lang", "text", "vote", "prior", "size")}
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language.upper() + "-x", " ".join(words * 20))
        for language, words in VOCABULARY.items()
    ]
    rows += [(None, "x"), ("en", None), ("", "y")]
    return fit_language_model(spark.createDataFrame(rows, "lang STRING, text STRING"))


@pytest.fixture(scope="module")
def found(spark, model):
    hidden_markup = f"<script>{make_sentence('en', 200)}</script><!-- {make_sentence('en', 200)} -->"
    rows = [
        (
            100 + n,
            f"http://site{n}.com/",
            make_html_page(make_sentence("en", seed=n), "en"),
        )
        for n in range(20)
    ]
    rows += [
        (
            200 + n,
            f"https://www.blatt.org/{n}",
            make_html_page(make_sentence("de", seed=n)),
        )
        for n in range(300)
    ]
    rows += [
        (
            600 + n,
            f"http://tpl{n}.net/",
            make_html_page(make_sentence("fr", seed=n), "xx"),
        )
        for n in range(10)
    ]
    rows += [
        (
            1,
            "https://www.blatt.org/fr",
            make_html_page(make_sentence("fr") + hidden_markup, "en"),
        ),
        (2, "HTTPS://user@WWW.Blatt.org:8080/x?y", make_html_page("hotel")),
        (3, "https://neu.blatt.org/", make_html_page("12345")),
        (4, "inconnu.fr/page", None),
        (5, "http://fresh.info/", make_html_page("", "de-AT")),
        (6, "http://fresh.com/", ""),
        (7, None, None),
        (8, "http://other.info/", make_html_page("", "xx")),
        (
            9,
            "http://" + "x" * 5000,
            make_html_page(
                "hotel " * 50 + "ch&acirc;teau " * 100_000 + "<script" * 9000
            ),
        ),
        (
            11,
            None,
            make_html_page(make_sentence("de", 9) + " " + make_sentence("en", 5), "en"),
        ),
        (None, "::not an address::", make_html_page(make_sentence("de"))),
        *[(10, "http://twice.co.uk/", make_html_page("?"))] * 2,
    ]
    result = identify_languages(pages(spark, rows), model).collect()
    assert len(result) == len(rows) and all(
        1 / 3 <= row.confidence <= 1 for row in result
    )
    return {row.page_id: row for row in result}


def test_long_visible_text_outweighs_markup_and_host_prior(found):
    assert (
        found[1].lang,
        found[1].text_lang,
        found[1].declared_lang,
        found[1].prior_lang,
    ) == ("fr", "fr", "en", "de")
    assert (found[9].lang, found[None].lang) == ("fr", "de")


def test_host_prior_resolves_ambiguous_text(found):
    assert (found[2].lang, found[2].host) == ("de", "www.blatt.org") and found[
        2
    ].text_lang != "de"


def test_declared_language_resolves_short_mixed_text(found):
    assert (found[11].lang, found[11].text_lang) == ("en", "de")


def test_unseen_host_falls_back_to_domain_then_suffix_prior(found):
    assert [found[page_id].lang for page_id in (3, 4, 6, 10)] == [
        "de",
        "fr",
        "en",
        "en",
    ]
    assert found[3].text_lang is None


def test_declared_language_mapping_is_learned_from_crawl(found):
    assert (found[5].lang, found[8].lang) == ("de", "fr")


def test_global_prior_weights_hosts_equally(spark, model):
    rows = [
        (n, "http://huge.example/", make_html_page(make_sentence("de")))
        for n in range(1, 500)
    ]
    rows += [
        (-n, f"http://small{n}.example/", make_html_page(make_sentence("fr")))
        for n in range(1, 4)
    ]
    assert (
        identify_languages(pages(spark, [*rows, (0, None, None)]), model)
        .filter("page_id = 0")
        .first()
        .lang
        == "fr"
    )


def test_defaults_to_first_language_without_evidence(spark, model):
    row = identify_languages(pages(spark, [(1, None, None)]), model).first()
    assert (row.lang, row.host, row.confidence) == ("de", None, pytest.approx(1 / 3))


def test_empty_training_data_and_empty_input(spark):
    untrained_model = fit_language_model(
        spark.createDataFrame([], "lang STRING, text STRING")
    )
    assert (
        untrained_model.languages == ["und"]
        and identify_languages(pages(spark, []), untrained_model).isEmpty()
    )
