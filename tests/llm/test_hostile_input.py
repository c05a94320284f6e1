"""No single text or page may stop a job: very long, deeply nested and unfinished input, made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from holdfast.llm import language, pseudonyms, quality_rules, wrappers


def test_a_megabyte_of_dots_and_digits(spark):
    texts = ["a@b" + ".c" * 500_000, "1." * 500_000, "+1 " * 300_000, "x" * 1_000_000, "a@" * 400_000]
    made = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("n_replaced", F.lit("old"))
    got = pseudonyms.pseudonymise(made, "key")
    assert got.columns == ["text", "n_replaced"]
    assert [r.n_replaced for r in got.collect()] == [1, 0, 0, 0, 0]


def test_credentials_are_told_from_prose(spark):
    # made-up credentials
    prose = ["token: understanding is good", "Password: Something else", "the secret = friendship"]
    real = ["token: abc123defg", "password=hunterTwoTwo", 'api_key = "abcdefghij"', "secret: 12345678"]
    got = pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in prose + real], "text string").coalesce(1), "key").collect()
    assert [r.n_replaced for r in got] == [0] * len(prose) + [1] * len(real)


@pytest.mark.parametrize(
    "page,words",
    [
        ("<div>" * 50_000 + "deep" + "</div>" * 50_000 + "<p>after</p>", ["deep", "after"]),
        ("<p>start</p>" + "<a" * 200_000, ["start"]),
        ("<p>start</p>" + '<a "' * 100_001 + "<p>end</p>", ["start", "end"]),
        ("<ul>" + "<li>x" * 100_000 + "</ul>", ["x"]),
        ("<b><i>" * 100_000 + "bold", ["bold"]),
        ("<!" * 200_000 + "<!--" * 100_000, []),
    ],
)
def test_a_page_takes_linear_time(page, words):
    began = time.time()
    wrappers.align(wrappers.wrapper_of(wrappers.parse(page)), wrappers.wrapper_of(wrappers.parse("<p>x</p>")))
    text = wrappers.main_text(page, [], [])
    assert time.time() - began < 20 and all(word in text for word in words)


def test_articles_keep_headings_notices_and_formulas():
    page = '''<body><div class="cookie-notice">ok?</div><article><h2 class="section-header">Results</h2><p class="notice-period">A notice.</p>
    <div class="login-guide">How to log in, if 2 < 3 or "a > b</div><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p></article></body>'''
    assert wrappers.main_text(page, [], []).split("\n") == ["Results", "A notice.", 'How to log in, if 2 < 3 or "a > b', "Let x=2."]


def test_numbers_are_no_letters(spark):
    made = spark.createDataFrame([(1, "½ ² ① 12"), (2, "ß"), (3, None)], "doc_id long, text string")
    train = spark.createDataFrame([(1, "aaa bbb", "x"), (2, "ccc ddd", "y")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(made, language.fit(train)).collect()}
    assert got[1] == got[3] == "und" and got[2] != "und"


def test_columns_named_like_measurements(spark):
    docs = spark.createDataFrame([(1, "one two", "theirs", 5)], "doc_id long, text string, n_words string, other int")
    row = quality_rules.record(quality_rules.measure(docs)).first()
    assert (row.n_words, row.other, row.doc_id) == (2, 5, 1)
