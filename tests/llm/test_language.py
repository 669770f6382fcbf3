"""Test language identification with synthetic languages and hosts."""

from collections import Counter

import numpy as np
import pytest

from ratingflow.llm import jobs, language
from tests.compare import collect_rows
from tests.llm.samples import collect_by_id, make_random_text, table

LETTERS = {"de": "abcdß", "en": "fghij", "fr": "klmné"}
PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_page(lang, seed=0, declared=None, n_words=30):
    attribute = f" lang='{declared}'" if declared else ""
    return f"<html{attribute}><body><p>{make_random_text(seed, n_words, LETTERS[lang]) if lang else '12 34'}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_random_text(lang, 3000, alphabet))
        for lang, alphabet in LETTERS.items()
    ] + [(None, "abc"), ("de", None)]
    return language.TrigramLanguageModel.fit(
        table(spark, rows, "lang string, text string")
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, request, is_large
):
    if is_large:
        request.getfixturevalue("beyond_broadcast")
    crawl = [("https://news.test/", make_html_page("en", n, "en")) for n in range(60)]
    crawl += [
        ("https://fr.shop.test/", make_html_page("fr", n, "fr")) for n in range(20)
    ]
    crawl += [("https://de.shop.test/", make_html_page("de", n)) for n in range(8)]
    hidden_text_html = f"<script>{make_html_page('en', n_words=90)}</script><!-- {make_html_page('en')} --><p>&eacute;klm k&#233;n &#{'9' * 5000};"
    cases = [
        ("https://news.test/a", make_html_page("de", declared="en"), "de"),
        ("https://lone.invalid/", make_html_page(None, declared="FR-ca"), "fr"),
        (None, "<meta content='fr' http-equiv='Content-Language'>", "fr"),
        ("http://lone.example.de/", make_html_page(None), "de"),
        ("HTTPS://user@DE.shop.test.:8080/x", None, "de"),
        ("https://new.shop.test/", "", "fr"),
        ("not an address", hidden_text_html, "fr"),
        (
            None,
            "<" * 50_000
            + make_html_page("en", n_words=5)
            + make_html_page("de", n_words=50_000)
            + "<script>" * 9000,
            "de",
        ),
        (None, None, "en"),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)] + [
        (None, *row) for row in crawl + crawl[:1]
    ]
    actual = collect_rows(
        language.identify_languages(table(spark, rows, PAGES_SCHEMA), model)
    )
    assert {
        row["page_id"]: row["lang"] for row in actual if row["page_id"] is not None
    } == {n: case[2] for n, case in enumerate(cases)}
    assert Counter(row["lang"] for row in actual if row["page_id"] is None) == {
        "en": 61,
        "fr": 20,
        "de": 8,
    }


def test_strips_only_closed_boilerplate_elements(spark, model):
    body = make_random_text("body", 60, LETTERS["de"])
    menu = make_random_text("menu", 300, LETTERS["fr"])
    bodies = [
        *(
            f"<{tag}-bar>{body}</{tag}-bar>"
            for tag in ("nav", "footer", "script", "style")
        ),
        f"<nav>{body}",
        f"<footer class='top'>{body}<footer>{menu}</footer>",
        f"<NAV id='top'><nav-bar>{menu}</nav-bar></nav >{body}",
        f"<nav>{menu}<nav>{menu}</nav>{menu}</nav>{body}",
        f"<nav>{'<a>klm</a>' * 50_000}</nav>{body}",
        "<nav><footer>" * 50_000 + body,
    ]
    rows = [(n, None, f"<title>fghij</title>{html}") for n, html in enumerate(bodies)]
    actual = collect_by_id(
        language.identify_languages(table(spark, rows, PAGES_SCHEMA), model), "page_id"
    )
    assert [actual[n]["text_lang"] for n in range(len(bodies))] == ["de"] * len(bodies)


def test_posterior_matches_manual_calculation(spark, model):
    rows = [(n, "http://a.site.test/", make_html_page("fr", n)) for n in range(3)] + [
        (3, "http://b.site.test/", make_html_page("de"))
    ]
    rows += [(4, "http://other.test/", make_html_page("en", declared="xx"))]
    rows += [(5, "http://a.site.test/", make_html_page(None, declared="xx"))]
    global_prior = np.array([2, 2, 4]) / 8
    suffix_prior = declared_prior = ([0, 1, 0] + 4 * global_prior) / 5
    domain_prior = ([1, 0, 0] + 4 * suffix_prior) / 5
    host_prior = ([0, 0, 3] + 4 * domain_prior) / 7
    unnormalized = host_prior * declared_prior / global_prior
    actual = collect_by_id(
        language.identify_languages(table(spark, rows, PAGES_SCHEMA), model), "page_id"
    )[5]
    assert (actual["lang"], actual["probability"]) == (
        "fr",
        pytest.approx(unnormalized[2] / unnormalized.sum()),
    )


def test_empty_pages_or_training_data(spark, model):
    assert language.identify_languages(table(spark, [], PAGES_SCHEMA), model).isEmpty()
    untrained_model = language.TrigramLanguageModel.fit(
        table(spark, [], "lang string, text string")
    )
    assert (
        language.identify_languages(
            table(spark, [(1, None, make_html_page("en"))], PAGES_SCHEMA),
            untrained_model,
        )
        .first()
        .lang
        == "und"
    )


def test_detected_language_matches_declared_language_on_sample_pages(spark, small_dir):
    actual = collect_rows(jobs.page_languages(spark, small_dir))
    assert np.mean([row["text_lang"] == row["declared_lang"] for row in actual]) > 0.95
    assert np.mean([row["lang"] == row["declared_lang"] for row in actual]) > 0.95
