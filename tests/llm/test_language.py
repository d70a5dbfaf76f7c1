"""Test language identification, with metadata resolving ambiguous text. All texts are synthetic."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, documents, create_df, random_text, stored
from tillroll.llm import queries
from tillroll.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tillroll.llm.web import extract_html_language, extract_visible_text

SYLLABLES = {"de": "sch ung keit ein ach", "fr": "eau oux que ier \u00e9"}
SHARED_WORD = "taxi"


def random_text_in_language(language: str, seed: int = 0, n_words: int = 40) -> str:
    return random_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model():
    texts = [
        random_text_in_language(language, 1, 2000)[:9000] + f" {SHARED_WORD}" * 50
        for language in SYLLABLES
    ]
    return LanguageModel.fit(pa.array(texts), list(SYLLABLES))


def run_language_id(spark, model, rows, **options):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_df(
        spark, rows_with_ids, "doc_id long, text string, tag string, origin string"
    )
    docs = docs.withColumns(
        dict.fromkeys(["host", "key", "language", "vote"], F.lit(0))
    )
    metadata_cols = {"declared": F.col("tag"), "host": F.col("origin")}
    return collect_sorted(
        identify_languages(docs, model, ["doc_id"], **metadata_cols, **options)
    )


@pytest.mark.parametrize("language", SYLLABLES)
def test_each_metadata_signal_resolves_ambiguous_text(spark, model, language):
    other_language = next(name for name in SYLLABLES if name != language)
    rows = [
        (SHARED_WORD, language, "declared.test"),
        (SHARED_WORD, None, f"user@Suffix.{language.upper()}:8080"),
        (SHARED_WORD, None, "www.known.test"),
        (SHARED_WORD, None, "new.known.test"),
        (SHARED_WORD, None, "stranger.test"),
        *(
            (random_text_in_language(language, seed), None, "www.known.test")
            for seed in range(20)
        ),
        *(
            (random_text_in_language(other_language, seed), None, "elsewhere.test")
            for seed in range(30)
        ),
    ]
    predictions = run_language_id(spark, model, rows)
    assert [row["language"] for row in predictions[:5]] == [language] * 4 + [
        other_language
    ]
    assert predictions[2]["confidence"] > predictions[4]["confidence"]


def test_long_text_overrides_metadata(spark, model):
    rows = [
        (random_text_in_language("fr", 1, 200_000), "de", "big.de"),
        (random_text_in_language("fr"), "de", "big.de"),
    ]
    rows += [(random_text_in_language("de"), "de", "big.de")] * 500
    predictions = run_language_id(spark, model, rows, accepted=["de"])
    assert [(row["language"], row["kept"]) for row in predictions[:3]] == [
        ("fr", False),
        ("fr", False),
        ("de", True),
    ]
    assert len(predictions) == 502


def test_rejects_texts_without_letters_or_in_unknown_language(spark, model):
    unknown_text = random_text(
        0, 30, "\u0436\u0430 \u043b\u0438 \u043d\u043e \u0431\u044b"
    )
    rows = [
        (text, "de", None) for text in (None, "", " \n", "12 + 3 = 15!", unknown_text)
    ]
    predictions = run_language_id(
        spark, model, [*rows, (random_text_in_language("de").upper(), None, None)]
    )
    actual = [(row["language"], row["kept"]) for row in predictions]
    assert actual == [("und", False)] * 5 + [("de", True)]


def test_breaks_ties_alphabetically(spark):
    model = LanguageModel.fit(pa.array([SHARED_WORD] * 2), ["fr", "de"])
    assert (
        run_language_id(spark, model, [(SHARED_WORD, None, None)])[0]["language"]
        == "de"
    )


def test_predictions_can_be_filtered_with_many_languages(spark):
    letters = [chr(0x4E00 + offset) for offset in range(100)]
    model = LanguageModel.fit(
        pa.array([f"{letter * 3} " * 9 for letter in letters]), letters
    )
    docs = documents(spark, [f"{letter * 3} " * 9 for letter in letters] * 10 + ["123"])
    rejected = identify_languages(docs, model, ["doc_id"]).where("NOT kept")
    assert [row.doc_id for row in rejected.collect()] == [1000]


def test_model_trained_without_labels_keeps_texts_with_letters(spark):
    docs = documents(spark, ["some words", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = train_language_model(docs)
    predictions = collect_sorted(identify_languages(docs, model, ["doc_id"]))
    assert [(row["language"], row["kept"]) for row in predictions] == [
        ("und", True),
        ("und", False),
    ]
    assert identify_languages(docs.limit(0), model, ["doc_id"]).collect() == []


def test_extracts_visible_text_and_declared_language_from_html(spark):
    cases = {
        '<HTML class="x" LANG="de-AT"><nav>menu</nav><p>a &amp;lt; b</p>': (
            "de",
            "a &lt; b",
        ),
        "<html xml:lang=fr><script>x='</p>'</script>1 < 2<!-- open": ("fr", "1 < 2"),
        '<html data-lang="es"><p lang="en">text': (None, "text"),
        None: (None, None),
    }
    html = F.col("html")
    pages = create_df(spark, [(page,) for page in cases], "html string")
    actual = pages.select(
        extract_html_language(html), F.trim(extract_visible_text(html))
    ).collect()
    assert list(map(tuple, actual)) == list(cases.values())


def test_query_is_accurate_on_held_out_documents_and_pages(spark, sample_dir):
    predictions = queries.languages(spark, sample_dir).collect()
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in stored(sample_dir, "documents").to_pylist()
    }
    docs = [row for row in predictions if row.doc_id is not None]
    held_out = [row for row in docs if zlib.crc32(str(row.doc_id).encode()) % 4 == 2]
    assert sum(row.language == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert len(docs) == len(labels) and sum(row.kept for row in docs) >= 0.99 * len(
        docs
    )

    # Sample URL paths start with the language. The operator ignores paths, so they serve as labels.
    urls = {
        page["page_id"]: page["url"] for page in stored(sample_dir, "pages").to_pylist()
    }
    pages = [row for row in predictions if row.page_id is not None]
    n_correct_combined = sum(f"/{row.language}/" in urls[row.page_id] for row in pages)
    n_correct_text_only = sum(
        f"/{row.text_language}/" in urls[row.page_id] for row in pages
    )
    assert n_correct_combined >= max(n_correct_text_only, 0.99 * len(urls))
