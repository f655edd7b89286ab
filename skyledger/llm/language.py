"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The last two factors are estimated from the crawl itself by summing text likelihoods per group. Priors are smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the whole crawl. Each member has one vote
in its parent level, so a large host cannot dominate, and a member's own vote is excluded from its prior.
"""

from collections.abc import Iterable, Iterator
from html import unescape
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from skyledger.llm.batches import map_texts
from skyledger.llm.columns import sanitize_text
from skyledger.llm.language_model import LanguageModel, language_code
from skyledger.operators.salted_join import salted_join
from skyledger.sources.scratch import materialize

# Weight of the parent level's prior, as a pseudo-count of votes.
SMOOTHING = 2.0
# Assumed accuracy of a language declaration and of a country-code TLD, before updating on the crawl.
DECLARATION_TRUST, SUFFIX_TRUST = 0.9, 0.8
DECLARATION_SMOOTHING = 20.0

# Country-code TLDs with a single dominant language.
TLDS_BY_LANGUAGE = {
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_URL_LEVELS = ("host", "domain", "suffix")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]{0,253}?)\.?(?:[/?#:\s]|$)"
_DOMAIN_PATTERN = (
    r"([^.]*\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*\.[^.]*|[^.]*)$"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|$)|<[^<>]*>"
)


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang`` and ``confidence`` over the model's languages for each ``page_id``, ``url`` and ``html`` row.

    ``host``, ``text_lang``, ``declared_lang`` and ``prior_lang`` report the individual signals.

    Null, empty or malformed signals are ignored; a page with no signals falls back to the crawl-wide prior. Pages are
    never truncated. Ties are broken alphabetically. Each row is treated as a separate page, even with a null or
    duplicate id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    languages = model.languages
    signals = materialize(_extract_language_signals(pages, model), "evidence")
    enriched = _with_declaration_likelihood(
        _with_host_prior(signals, languages), signals, languages
    )

    text_likelihood = coalesce("likelihood", _array_literal([1.0] * len(languages)))
    joint = zip_with(
        zip_with(text_likelihood, "declaration", lambda a, b: a * b),
        "prior",
        lambda a, b: a * b,
    )
    return enriched.withColumn("joint", joint).select(
        "page_id",
        _most_likely_language("joint", languages).alias("lang"),
        (array_max("joint") / _sum_elements(col("joint"))).alias("confidence"),
        nullif("host", lit("")).alias("host"),
        _most_likely_language("likelihood", languages).alias("text_lang"),
        "declared_lang",
        _most_likely_language("prior", languages).alias("prior_lang"),
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: list[str]) -> Iterator[tuple]:
        return zip(map(broadcast_model.value.likelihoods, map(unescape, texts)))

    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    parsed = pages.select(
        "page_id", host.alias("host"), sanitize_text("html").alias("html")
    ).select(
        "page_id",
        "host",
        regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        substring_index("host", ".", -1).alias("suffix"),
        coalesce(
            *(
                language_code(regexp_extract("html", pattern, 1))
                for pattern in _DECLARATION_PATTERNS
            )
        ).alias("declared_lang"),
        regexp_replace("html", _NON_CONTENT_PATTERN, " ").alias("text"),
    )
    return map_texts(parsed, score_texts, "likelihood ARRAY<DOUBLE>")


def _with_host_prior(pages: DataFrame, languages: list[str]) -> DataFrame:
    """Aggregate votes up the URL hierarchy, then propagate each level's ``prior`` down to its members."""
    num_languages = len(languages)
    vote = coalesce(
        when(col("host") != "", col("likelihood")),
        _array_literal([0.0] * num_languages),
    )
    level_dfs = [pages.withColumn("vote", vote)]
    for depth in range(len(_URL_LEVELS)):
        members = level_dfs[-1].groupBy(*_URL_LEVELS[depth:])
        groups = members.agg(
            _sum_vectors("vote", num_languages).alias("votes"), count("*").alias("size")
        )
        level_dfs.append(
            materialize(
                groups.withColumn("vote", _normalize_vector(col("votes"))), "votes"
            )
        )

    crawl_votes = _array_literal(
        level_dfs[-1].agg(_sum_vectors("vote", num_languages)).first()[0]
    )
    crawl_prior = _smooth_votes(
        crawl_votes, _array_literal([1 / num_languages] * num_languages)
    )
    parents = level_dfs.pop().withColumn(
        "prior", _apply_tld_prior(crawl_prior, languages)
    )
    for level, members, member_key in zip(
        reversed(_URL_LEVELS), reversed(level_dfs), ("domain", "host", "page_id")
    ):
        parent_priors = parents.select(
            level, col("votes").alias("all_votes"), col("prior").alias("base")
        )
        joined = salted_join(
            members, parent_priors, parents.select(level, "size"), member_key
        )
        parents = joined.withColumn(
            "prior", _smooth_votes(col("all_votes"), col("base"))
        ).drop("all_votes", "base")
        if level != "host":
            parents = materialize(parents, "priors")
    return parents


def _smooth_votes(all_votes: Column, base_prior: Column) -> Column:
    """Return the leave-one-out Dirichlet posterior mean, using only the other members' votes."""
    return _normalize_vector(
        zip_with(
            _subtract_own_votes(all_votes, col("vote")),
            base_prior,
            lambda votes, prior: votes + SMOOTHING * prior,
        )
    )


def _apply_tld_prior(prior: Column, languages: list[str]) -> Column:
    pairs = (
        (suffix, code)
        for code, suffixes in TLDS_BY_LANGUAGE.items()
        for suffix in suffixes.split()
    )
    tld_language = try_element_at(
        create_map(*map(lit, chain.from_iterable(pairs))), "suffix"
    )

    def boost_tld_language(probability: Column, code: Column) -> Column:
        return (1 - SUFFIX_TRUST) * probability + when(
            code == tld_language, SUFFIX_TRUST
        ).otherwise(0.0)

    return _normalize_vector(
        zip_with(prior, _array_literal(languages), boost_tld_language)
    )


def _with_declaration_likelihood(
    pages: DataFrame, signals: DataFrame, languages: list[str]
) -> DataFrame:
    """Add ``declaration``: per language, the smoothed fraction of its other pages with the same ``declared_lang``."""
    num_languages = len(languages)
    by_declaration = signals.filter(col("declared_lang").isNotNull()).groupBy(
        "declared_lang"
    )
    vote_sums = materialize(
        by_declaration.agg(_sum_vectors("likelihood", num_languages).alias("alike")),
        "declarations",
    )
    total_votes = _array_literal(
        vote_sums.agg(_sum_vectors("alike", num_languages)).first()[0]
    )

    def get_declaration_prior(code: Column) -> Column:
        return when(code == col("declared_lang"), DECLARATION_TRUST).otherwise(
            (1 - DECLARATION_TRUST) / num_languages
        )

    own_votes = coalesce("likelihood", _array_literal([0.0] * num_languages))
    other_votes = _subtract_own_votes(col("alike"), own_votes)
    smoothed_votes = zip_with(
        other_votes,
        _array_literal(languages),
        lambda votes, code: votes + DECLARATION_SMOOTHING * get_declaration_prior(code),
    )
    likelihood = zip_with(
        smoothed_votes,
        _subtract_own_votes(total_votes, own_votes),
        lambda votes, total: votes / (total + DECLARATION_SMOOTHING),
    )
    # Safe to broadcast: there are at most 26^2 + 26^3 language codes.
    joined = pages.join(broadcast(vote_sums), "declared_lang", "left")
    return joined.withColumn(
        "declaration", coalesce(likelihood, _array_literal([1.0] * num_languages))
    )


def _array_literal(values: Iterable) -> Column:
    return array(*map(lit, values))


def _sum_vectors(vector_col: str, length: int) -> Column:
    return array(
        *(coalesce(F.sum(col(vector_col)[i]), lit(0.0)) for i in range(length))
    )


def _sum_elements(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _normalize_vector(vector: Column) -> Column:
    """Scale the vector to sum to 1. A zero vector is returned unchanged."""

    def divide_by_total(total: Column) -> Column:
        return transform(
            vector, lambda value: coalesce(try_divide(value, total), lit(0.0))
        )

    return aggregate(
        vector, lit(0.0), lambda total, value: total + value, divide_by_total
    )


def _subtract_own_votes(votes: Column, own_votes: Column) -> Column:
    return zip_with(
        votes, own_votes, lambda total, own_vote: greatest(total - own_vote, lit(0.0))
    )


def _most_likely_language(vector_col: str, languages: list[str]) -> Column:
    return get(
        _array_literal(languages),
        array_position(vector_col, array_max(vector_col)).cast("int") - 1,
    )
