"""Tests for language identification. All pages and URLs are synthetic."""

import pytest

from rollcall.llm import queries
from rollcall.llm.language_id import (
    docs_to_pages,
    identify_languages,
    train_language_model,
)
from tests.compare import row_multiset, collect_records, shared_data_dir
from tests.llm.corpus import documents, table, with_conflicting_columns

ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden "
    * 9
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden im großen garten "
    * 9
)


@pytest.fixture(scope="module")
def identify(spark):
    rows = [(0, ENGLISH, "en"), (1, ENGLISH, "EN"), (2, GERMAN, "de")]
    rows += [(3, "?", None), (4, None, "en")]
    model = train_language_model(with_conflicting_columns(documents(spark, rows)))

    def predict(pages):
        pages_table = table(
            "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
        )
        predictions_df = identify_languages(
            with_conflicting_columns(spark.createDataFrame(pages_table)), model
        )
        return sorted(collect_records(predictions_df), key=lambda row: row["page_id"])

    return predict


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    identify, easily_hot
):
    cases = [
        ("https://a.example.com/", f'<html lang="en"><p>{GERMAN}', "de"),
        ("https://b.example.com/", "<HTML xml:lang='de-AT'><p>123", "de"),
        (
            "https://b.example.com/",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
        ),
        ("https://example.at/", "", "de"),
        ("http://me@DE.example.org:80/x?y", None, "de"),
        ("https://new.example.org/", "<p>42</p>", "de"),
        (
            "https://en.example.org/",
            f"<script>'</p>{GERMAN}'</script><!-- {GERMAN} -->",
            "en",
        ),
        ("https://c.example.com/", "<p>sch&ouml;n gro&szlig;en", "de"),
        (
            "https://en.example.org/",
            '<html lang="en"><div>Das Wetter ist schön</div>',
            "en",
        ),
        ("https://unknown.test/", '<html lang="zz">', "en"),
    ]
    crawl = [("https://de.example.org/", GERMAN)] * 30 + [
        ("https://en.example.org/", ENGLISH)
    ] * 10
    crawl += [("https://site.example/", ENGLISH)] * 30
    predictions = identify([case[:2] for case in cases] + crawl)
    assert [row["lang"] for row in predictions[: len(cases)]] == [
        case[2] for case in cases
    ]


def test_prior_uses_hierarchical_smoothing(identify):
    crawl = [
        ("http://a.x.test", GERMAN),
        ("http://b.x.test", ENGLISH),
        ("http://y.test", ENGLISH),
    ]
    empty_page, *_ = identify(
        [("http://a.x.test", ""), *crawl, ("http://z.example", ENGLISH)]
    )
    english_prior = 1 / 2
    for num_english, num_pages in (3, 4), (2, 3), (1, 2), (0, 1):
        english_prior = (num_english + 5 * english_prior) / (num_pages + 5)
    assert (empty_page["lang"], empty_page["confidence"]) == (
        "de",
        pytest.approx(1 - english_prior),
    )


def test_unreliable_language_declarations_are_downweighted(identify):
    def get_confidence(num_mislabeled):
        crawl = [
            (None, f"<html lang=de>{ENGLISH if i < num_mislabeled else GERMAN}")
            for i in range(30)
        ]
        crawl += [(None, GERMAN if i < num_mislabeled else ENGLISH) for i in range(30)]
        return identify([(None, "<html lang=de>"), *crawl])[0]["confidence"]

    assert (get_confidence(0), get_confidence(12)) == pytest.approx((39 / 40, 27 / 40))


def test_assigns_language_to_every_edge_case_page(identify):
    pages = [
        (None, None),
        ("", ""),
        ("::", "<"),
        ("no address", "<script" * 50_000),
        ("x", "🌿"),
    ]
    predictions = identify(pages * 2 + [("http://[::1]/", "<p>" * 300_000 + GERMAN)])
    assert len(predictions) == 11 and predictions[-1]["lang"] == "de"
    assert all(
        row["lang"] in ("en", "de") and 0.5 <= row["confidence"] <= 1
        for row in predictions
    )
    assert identify([]) == []


def test_handles_arbitrarily_long_numeric_character_references(identify):
    zero_padded_html = "".join(f"&#{ord(char):05000d};" for char in "schön und großen")
    predictions = identify(
        [(None, zero_padded_html), (None, f"&#{'1' * 5000}; &#0; {ENGLISH}")]
    )
    assert [row["text_lang"] for row in predictions] == ["de", "en"]


def test_language_is_undetermined_without_training_data(spark):
    pages_df = spark.createDataFrame(
        table("pages", [(None, "http://example.de", GERMAN)] * 2)
    )
    predictions_df = identify_languages(
        pages_df, train_language_model(documents(spark, []))
    )
    assert row_multiset(predictions_df, "page_id", "lang") == {(None, "und"): 2}


def test_identifies_long_tail_languages(spark):
    rows = [(i, f"{chr(0x4E00 + 67 * i) * 3} " * 40, f"x{i:03d}") for i in range(120)]
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(
        docs_to_pages(docs_df), train_language_model(docs_df), ["doc_id"]
    )
    assert row_multiset(predictions_df, "doc_id", "lang") == row_multiset(
        docs_df, "doc_id", "lang"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = documents(spark, [(0, ENGLISH, "en"), (1, GERMAN, "de")])
    model_bytes = train_language_model(docs_df).log_chances.nbytes
    assert train_language_model(docs_df, model_bytes).languages == ("de", "en")
    with pytest.raises(ValueError, match="languages"):
        train_language_model(docs_df, model_bytes - 1)


def test_identifies_held_out_documents_from_text(spark):
    docs_df = queries.read(spark, shared_data_dir("sf0.01"), "documents")
    model = train_language_model(docs_df.where("doc_id % 2 = 0"))
    held_out_df = docs_df.where("doc_id % 2 = 1")
    predictions = row_multiset(
        identify_languages(docs_to_pages(held_out_df), model, ["doc_id"]),
        "doc_id",
        "lang",
    )
    assert (
        len(predictions & row_multiset(held_out_df, "doc_id", "lang"))
        >= 0.98 * held_out_df.count()
    )


def test_plain_text_is_not_parsed_as_html(spark):
    docs_df = documents(
        spark, [(0, ENGLISH, "en"), (1, f"<html lang=en><script>{GERMAN}", "de")]
    )
    predictions_df = identify_languages(
        docs_to_pages(docs_df), train_language_model(docs_df), ["doc_id"]
    )
    assert sorted(row_multiset(predictions_df, "lang", "declared_lang")) == [
        ("de", None),
        ("en", None),
    ]


def test_predicted_language_matches_url_path_on_shared_dataset(spark):
    predictions = collect_records(
        queries.languages(spark, shared_data_dir("sf0.01")).where("doc_id IS NULL")
    )
    assert (
        sum(f"/{row['lang']}/" in row["url"] for row in predictions)
        >= 0.99 * len(predictions)
        > 0
    )
