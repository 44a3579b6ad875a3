"""Language identification for web pages by Bayesian fusion of four signals.

The likelihoods of a page's text, its declared HTML language and its domain suffix are multiplied by
a per-host prior. The prior is the language distribution of the host's other pages, smoothed
hierarchically towards the domain, the suffix and finally the whole crawl. The text likelihood
therefore dominates for long pages, while short pages rely more on the other signals.
"""

import html
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import add_batch_columns, map_slices, whole_text
from rollcall.llm.ragged import Ragged
from rollcall.operators.skew import skew_aware_join
from rollcall.workspace import materialize, materialize_measured

UNDETERMINED = "und"
# Country-code TLDs mapped to the language most of their sites use.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(["uk", "us", "au", "nz", "ie"], "en"),
    **dict.fromkeys(["de", "at"], "de"),
    **dict.fromkeys(["es", "mx", "ar", "cl", "pe"], "es"),
    **dict.fromkeys(["pt", "br"], "pt"),
    **{
        "fr": "fr",
        "it": "it",
        "nl": "nl",
        "pl": "pl",
        "ru": "ru",
        "jp": "ja",
        "cn": "zh",
    },
}
# The model is broadcast and takes four bytes per bin per language.
MAX_MODEL_BYTES = 512 << 20
_BIN_BITS = 16
# Each byte appears in three trigrams, so each log-likelihood is weighted by one third.
_OVERLAP = 3
_UNSEEN_PROBABILITY_MASS = 0.01
# A page may contain quotes or ads in another language. The probability that these make up most of
# its text decays by a factor of e per this many letters.
_LETTERS_PER_NAT = 25
_SUFFIX_RELIABILITY = 0.8
_COUNT_BATCH_BYTES = 4 << 20
_LEVELS = ("suffix", "domain", "host")
_EVIDENCE_SCHEMA = "log_likelihoods array<double>, vote array<double>, text_lang string, declared_lang string"

_HIDDEN_TAGS = ("script", "style", "nav", "footer", "noscript")
_HIDDEN_HTML_PATTERN = "|".join(
    [r"(?is)<!--.*?(-->|$)", *(rf"<{t}\b.*?(</{t}\s*>|$)" for t in _HIDDEN_TAGS)]
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*[\s:]lang\s*=\s*["']?\s*(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
    r"""(?i)<meta\b[^>]*content-language[^>]*content\s*=\s*["']?\s*(?P<code>[a-z]{2,3})\b""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed byte-trigram bins."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def train_language_model(
    docs: DataFrame, most_model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Train a byte-trigram model for each ``lang`` on the full ``text`` of its rows.

    Unlabelled rows are ignored. If no rows are labelled, the only language is "und". Each language
    takes 256 KiB; raises ValueError if the total exceeds ``most_model_bytes``.
    """
    labelled = docs.select(F.lower("lang").alias("lang"), whole_text()).where(
        F.length("lang") > 0
    )
    max_languages = most_model_bytes // (4 << _BIN_BITS)
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: check the labels or raise most_model_bytes"
        )
    languages = tuple(row.lang for row in lang_counts) or (UNDETERMINED,)

    def count_trigrams(batch: pa.RecordBatch) -> list:
        bins = _trigram_bins(batch["text"])
        lang_index = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        cells = np.repeat(lang_index << _BIN_BITS, bins.sizes()) | bins.values
        return list(np.unique(cells, return_counts=True))

    partial_counts = map_slices(
        labelled, count_trigrams, "cell long, count long", _COUNT_BATCH_BYTES
    )
    cells, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    table = np.zeros((len(languages), 1 << _BIN_BITS), np.float32)
    table.flat[cells.to_numpy()] = totals.to_numpy()
    # Convert counts to log probabilities in place to avoid a second copy of a large model.
    for row in table:
        probs = row.astype(float) / max(row.sum(dtype=float), 1)
        row[:] = np.log(
            (1 - _UNSEEN_PROBABILITY_MASS) * probs + _UNSEEN_PROBABILITY_MASS / len(row)
        )
    return LanguageModel(languages, table)


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("page_id",),
    smoothing: float = 5.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Return each row's ``ids``, ``url``, predicted ``lang`` and ``confidence``, plus the evidence
    columns ``host``, ``text_lang``, ``declared_lang`` and ``host_lang``.

    Each level of the prior is smoothed towards its parent with a weight of ``smoothing`` pages. The
    reliability of declared languages is estimated from how often they match the text in the crawl.

    Null, empty or unrecognised evidence is ignored, so a page with none gets the crawl's most
    common language. Ties go to the language with more training rows. Duplicate rows each count.
    Only the ``ids``, ``url`` and ``html`` columns are read. Empty input returns an empty result.
    """
    languages = F.lit(list(model.languages))
    n_langs = len(model.languages)
    evidence = _extract_page_evidence(pages.select(*ids, "url", "html"), model)
    has_text = F.isnotnull("text_lang")
    declared_index = F.array_position(languages, F.col("declared_lang")).cast("int") - 1
    agreement = F.when(has_text, F.get("vote", declared_index))
    evidence, metrics = materialize_measured(
        evidence,
        votes=_elementwise_sum("vote", n_langs),
        agreed=F.sum(agreement),
        declared=F.count(agreement),
    )
    # Smooth with a prior of nine correct declarations out of ten.
    reliability = ((metrics["agreed"] or 0) + 9) / (metrics["declared"] + 10)
    votes = _aggregate_votes_by_host(evidence, n_langs)
    rows = skew_aware_join(
        evidence, votes, ["host"], [*ids, "url"], "left", metrics["rows"]
    )

    prior = _smooth_votes(
        F.lit(list(metrics["votes"])),
        F.array_repeat(F.lit(1 / n_langs), n_langs),
        smoothing,
    )
    rows = rows.withColumn("prior", prior)
    for level in _LEVELS:
        level_prior = _smooth_votes(F.col(f"{level}_votes"), F.col("prior"), smoothing)
        rows = rows.withColumn("prior", F.coalesce(level_prior, "prior"))
    suffix_map = F.create_map(
        *(F.lit(part) for pair in suffix_languages.items() for part in pair)
    )
    suffix_lang = suffix_map.cast("map<string, string>")[F.col("suffix")]

    def joint_probability(log_likelihood: Column, index: Column) -> Column:
        declared_ratio = _hint_likelihood_ratio(
            F.col("declared_lang"), languages[index], reliability, n_langs
        )
        suffix_ratio = _hint_likelihood_ratio(
            suffix_lang, languages[index], _SUFFIX_RELIABILITY, n_langs
        )
        return (
            F.exp(log_likelihood)
            * declared_ratio
            * suffix_ratio
            * F.col("prior")[index]
        )

    return rows.withColumn(
        "joint", F.transform("log_likelihoods", joint_probability)
    ).select(
        *ids,
        "url",
        _most_likely_language(languages, "joint").alias("lang"),
        (F.array_max("joint") / _array_sum(F.col("joint"))).alias("confidence"),
        "host",
        "text_lang",
        "declared_lang",
        _most_likely_language(languages, "prior").alias("host_lang"),
    )


def docs_to_pages(docs: DataFrame) -> DataFrame:
    """Adapt plain text for `identify_languages`, with ``source`` as host and no declared language."""
    escaped = F.replace(
        F.replace("text", F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )
    return docs.select("doc_id", F.col("source").alias("url"), escaped.alias("html"))


def _extract_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract per-page signals. ``vote`` is the text-only posterior, or zeros if there is no text."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model.log_chances)
    languages = pa.array(model.languages)

    def score_batch(markup: pa.Array) -> list:
        bins = _trigram_bins(_extract_visible_text(markup))
        page_index = bins.owners()
        is_empty = bins.sizes() == 0
        sums = [
            np.bincount(page_index, row.take(bins.values), len(bins))
            for row in broadcast_model.value
        ]
        log_probs = np.stack(sums, axis=1) / _OVERLAP
        log_probs -= log_probs.max(axis=1, keepdims=True)
        votes = (
            np.exp(log_probs)
            / np.exp(log_probs).sum(axis=1, keepdims=True)
            * ~is_empty[:, None]
        )
        log_probs = np.logaddexp(log_probs, -bins.sizes()[:, None] / _LETTERS_PER_NAT)
        offsets = len(languages) * np.arange(len(bins) + 1)
        score_columns = [
            Ragged(matrix.ravel(), offsets).to_lists() for matrix in (log_probs, votes)
        ]
        codes = (
            pc.struct_field(pc.extract_regex(markup, pattern), 0)
            for pattern in _LANG_DECLARATION_PATTERNS
        )
        text_lang = languages.take(pa.array(log_probs.argmax(axis=1), mask=is_empty))
        return [*score_columns, text_lang, pc.ascii_lower(pc.coalesce(*codes))]

    host_pattern = (
        r"^\s*+(?:[a-zA-Z][\w+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
    )
    host = F.nullif(
        F.btrim(F.lower(F.regexp_extract("url", host_pattern, 1)), F.lit(".")),
        F.lit(""),
    )
    with_domain = _add_domain_and_suffix(pages.withColumn("host", host))
    return add_batch_columns(
        with_domain, [whole_text("html")], score_batch, _EVIDENCE_SCHEMA
    ).drop("html")


def _add_domain_and_suffix(df: DataFrame) -> DataFrame:
    """Add the host's ``suffix`` and ``domain``. Domains under e.g. co.uk keep three labels."""
    last_two, last_three = (
        F.substring_index("host", ".", -n_labels) for n_labels in (2, 3)
    )
    domain = F.when(
        last_two.rlike(r"^(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"), last_three
    ).otherwise(last_two)
    return df.withColumns(
        {"suffix": F.substring_index("host", ".", -1), "domain": domain}
    )


def _aggregate_votes_by_host(evidence: DataFrame, n_langs: int) -> DataFrame:
    """Return one row per host with page votes summed at the host, domain and suffix levels."""
    grouped = evidence.where(F.isnotnull("host")).groupBy(*_LEVELS)
    host_votes, metrics = materialize_measured(
        grouped.agg(_elementwise_sum("vote", n_langs).alias("host_votes"))
    )
    hosts = host_votes
    for level in _LEVELS[:-1]:
        level_votes = host_votes.groupBy(level).agg(
            _elementwise_sum("host_votes", n_langs).alias(f"{level}_votes")
        )
        hosts = skew_aware_join(
            hosts, level_votes, [level], ["host"], row_count=metrics["rows"]
        )
    return materialize(hosts.drop(*_LEVELS[:-1]))


def _smooth_votes(votes: Column, parent_prior: Column, smoothing: float) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards ``parent_prior``."""
    other_votes = F.zip_with(
        votes, "vote", lambda total, page_vote: F.greatest(total - page_vote, F.lit(0))
    )
    counts = F.zip_with(
        other_votes, parent_prior, lambda count, prob: count + smoothing * prob
    )
    return F.zip_with(
        counts,
        F.array_repeat(_array_sum(counts), F.size(counts)),
        lambda n, total: n / total,
    )


def _hint_likelihood_ratio(
    hint: Column, language: Column, reliability: float, n_langs: int
) -> Column:
    """Return the likelihood ratio of the hinted language to any other, or 1 if it doesn't match."""
    odds = reliability / (1 - reliability) * max(n_langs - 1, 1)
    return F.when(hint == language, odds).otherwise(1.0)


def _elementwise_sum(column: str, size: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(column)[index]), F.lit(0.0)) for index in range(size))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _most_likely_language(languages: Column, probs_col: str) -> Column:
    return F.element_at(
        languages, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
    )


def _extract_visible_text(markup: pa.Array) -> pa.Array:
    visible_html = pc.replace_substring_regex(markup, _HIDDEN_HTML_PATTERN, " ")
    texts = pc.replace_substring_regex(visible_html, r"<[a-zA-Z/!?][^>]*(>|$)", " ")
    # Truncate numeric character references: Python rejects integers with thousands of digits, and
    # eight digits already exceed the Unicode range.
    texts = pc.replace_substring_regex(texts, r"&#0*([0-9]{1,8})[0-9]*", r"&#\1")
    return pa.array(map(html.unescape, texts.to_pylist()), pa.string())


def _trigram_bins(texts: pa.Array) -> Ragged:
    """Hash the byte trigram centred on each letter to a bin. ASCII non-letters count as spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data = Ragged.from_bytes(padded)
    is_letter = (data.values - np.uint8(ord("a")) < 26) | (data.values >= 128)
    letters = (data.values * is_letter).astype(np.uint32)
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
    bins = (trigrams * np.uint32(2654435769) >> 32 - _BIN_BITS).astype(np.uint16)
    return Ragged(bins, data.offsets).where(is_letter)
