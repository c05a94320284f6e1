"""Text operators against brute-force versions, round trips and held-out rows, on small rows made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import bpe, components, exact_dedup, language, mixing, near_dedup, pseudonyms, quality_model, quality_rules, url_reputation, wrappers
from holdfast.sources.workspace import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain ones, exact and near copies, repeats, and odd ones."""
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    base = words(rng, 150).split()
    for k in range(40):  # near copies of one text
        own = list(base)
        own[k * 3] = f"changed{k}"
        texts.append(" ".join(own))
    texts += [texts[3].replace(" ", "\n  ")] * 3 + ["same line here\n" * 20, "a b c d e " * 30, None, "", " \t\n", "word", "Ünï çødé ½ 漢字 😀 \x1c\x85 end", words(rng, 20000)]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_measurements_match_a_plain_count(docs, rows):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for doc_id, text, *_ in rows:
        own = WORD.findall(text or "")
        places = {}
        for i in range(len(own) - 4):
            places.setdefault(tuple(own[i : i + 5]), []).append(i)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))


def test_ledger_policies_and_ablations_agree(docs, empty):
    ledger = quality_rules.record(quality_rules.measure(docs)).cache()
    rejected = ledger.where(~quality_rules.passes("full")).count()
    table = quality_rules.ablations(ledger).where("policy = 'full'").collect()
    assert {r.rejected for r in table if r.failed} <= {r.failed for r in table} | {r.rejected for r in table}
    assert sum(r.rejected_only_by_it for r in table) <= rejected
    assert quality_rules.record(quality_rules.measure(empty)).count() == 0


def test_exact_groups_match_hashing_in_python(docs, rows, empty):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert got == expected
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_golomb_rice_round_trip():
    rng = np.random.default_rng(2)
    for n, bits, rice in ((1, 40, 39), (300, 30, 21), (2000, 12, 0)):
        values = np.unique(rng.integers(0, 1 << bits, n).astype(np.uint64))
        assert (exact_dedup.rice_decode(exact_dedup.rice_encode(values, rice), len(values), rice) == values).all()


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {i: set(near_dedup.shingles(t).tolist()) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_inside_a_large_group_of_similar_texts(spark):
    """Texts of one template are 70 % alike and unlinked; every second one has a partner just over the threshold."""
    rng = random.Random(8)
    template = words(rng, 144)
    made = []
    for k in range(300):
        shared = words(rng, 6)
        made += [(2 * k + end, f"{template} {shared} {words(rng, 24)}") for end in (0, 1)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i, _ in made}


def test_encoding_equals_the_reference_library_and_decodes_back(docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(path))}
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for doc_id, text, *_ in rows:
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded).decode() == (text or "")


def test_merging_asks_the_vocabulary_twice_a_merge():
    asked = []

    class Counted(dict):
        def get(self, key):
            asked.append(key)
            return super().get(key)

    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abab", b"abababab"]
    encoder = bpe.Encoder(tokens, bpe.PerfectHash(tokens))
    encoder.ranks = Counted(encoder.ranks)
    assert np.frombuffer(encoder.encode("ababababc"), "<u4").tolist() == [258, ord("c")]
    assert len(asked) <= 2 * 7


def test_few_links_are_followed_without_a_shuffle(spark, monkeypatch):
    plans = []

    def staged(df, purpose="stage"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(components, "materialize", staged)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        chain = spark.createDataFrame([(n, n - 1) for n in range(1, 12)], "node long, root long")
        got = components.roots(chain).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {(r.node, r.root) for r in got} == {(n, 0) for n in range(1, 12)}
    assert plans and not any("hashpartitioning" in plan for plan in plans)


def test_mix_comes_near_its_targets(docs, spark, empty):
    sizes = mixing.sized(docs.select("doc_id", "source", "text")).cache()
    mixed = mixing.repetitions(sizes).collect()
    assert len(mixed) == docs.count() and all(0 <= r.copies <= 3 for r in mixed)
    assert {r.doc_id: r.copies for r in mixed} == {r.doc_id: r.copies for r in mixing.repetitions(sizes.repartition(5)).collect()}
    assert mixing.repetitions(mixing.sized(empty)).count() == 0
    plain = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(plain).collect()}
    assert targets["a"] == 30 and targets["b"] == pytest.approx(1980 * 2 / 3) and targets[None] == pytest.approx(1980 / 3)


def test_language_on_held_out_rows(spark, empty):
    rng = random.Random(1)
    alphabet = {"x": "abcdeo", "y": "abkzuw"}
    made = [(i, " ".join("".join(rng.choice(alphabet["xy"[i % 2]]) for _ in range(5)) for _ in range(20)), "xy"[i % 2]) for i in range(120)]
    model = language.fit(spark.createDataFrame(made[:90], "doc_id long, text string, lang string"))
    odd = [(200, None, None), (201, "12 !", None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(made[90:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made[90:])
    assert got[200].lang_pred == got[201].lang_pred == "und" and got[200].score == 0
    assert language.fit(empty.select("doc_id", "text", "lang")) is None


def test_quality_model_separates_classes(spark):
    rng = random.Random(3)
    made = [(i, words(rng, 60) if i % 2 else "BUY!! ### " * rng.randint(8, 30), i % 2) for i in range(80)]
    df = spark.createDataFrame(made, "doc_id long, text string, quality int")
    described = quality_rules.measure(df).select("doc_id", "quality", *[c.alias(n) for n, c in quality_model.statistics().items()]).cache()
    score = quality_model.fit(described.where("doc_id < 60"))
    held_out = described.where("doc_id >= 60").select("quality", score.alias("score")).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in held_out)
    assert described.select(quality_model.fit(described.limit(0)).alias("s")).first().s == 0.5


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = "card 4539 1488 0343 6467, mail jo.do@site.example.com on 2020-02-29 from 10.1.2.255 or +1 (555) 010-2030; no card: 4539148803436468, no day: 2021-02-30"
    first, again, none = pseudonyms.pseudonymise(spark.createDataFrame([(text,), ("x " + text,), (None,)], "text string"), "key").collect()
    assert first.n_replaced == 5 and again.text == "x " + first.text and none.text is None
    for old in ("4539 1488", "jo.do", "2020-02-29", "10.1.2.255", "010-2030"):
        assert old not in first.text
    assert "4539148803436468" in first.text and "2021-02-30" in first.text
    card = [int(c) for c in re.search(r"card ([\d ]+),", first.text)[1] if c != " "][::-1]
    assert sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(card)) % 10 == 0
    days = spark.range(17 * 4297).select(pseudonyms.permute(F.col("id"), F.lit(17).cast("long"), F.lit(4297).cast("long"), "key", "date").alias("day"))
    assert days.distinct().count() == 17 * 4297


def test_pages_give_their_article(spark):
    page = '<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class="cookie-notice">ok?</div><article><h1>H &amp; {0}</h1><p>one<br>{0} <b>two</b><p>three</article><div id="comments"><p>bad</p></div><footer>f</footer>'
    made = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "http://b.example/", "plain &lt; text")]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: f"H & {i}\none {i} two\nthree" for i in range(4)} | {9: "", 10: "plain < text"}


def test_pseudonyms_of_numbers_from_many_places(spark):
    # made-up personal data
    values = ["555-010-2030", "555.010.2030", "+44 20 7946 0958", "+4915112345678", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "12/25/1999", "25/12/1999"]
    wrong = ["666-45-6789", "123-00-6789", "DE88 3704 0044 0532 0130 00", "13/25/1999"]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(f"is {v} it",) for v in values + wrong], "text string").coalesce(1), "key").collect()]
    new = [text[3:-3] for text in got]
    assert new[len(values) :] == wrong
    for old, other in zip(values, new):
        assert old != other and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", other)
    assert new[2].startswith("+44 ") and new[3].startswith("+49") and int(new[7][3:5]) > 12
    for account in (new[5].replace(" ", ""), new[6]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def articles(spark, pages):
    made = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in wrappers.extract(spark.createDataFrame(made, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_code_with_angle_brackets_hides_no_text(spark):
    page = "<body><script>for(i=0;i<n;i++){{f(i)}}</script><p>text {0}</p><style>a<b{{}}</style><p>more {0}</p></body>"
    assert articles(spark, [page.format(i) for i in range(4)]) == [f"text {i}\nmore {i}" for i in range(4)]


def test_class_words_hide_no_whole_page(spark):
    page = '<body class="single right-sidebar"><div class="page has-sidebar"><div class="share">share {0}</div><article class="post has-comments"><p>text number {0} of a long article about things</p></article></div></body>'
    assert articles(spark, [page.format(i) for i in range(4)]) == [f"text number {i} of a long article about things" for i in range(4)]
    boxed = page.replace("article", "div").replace("about things", "about things " * 9)
    assert all(f"text number {i}" in text and "share" not in text for i, text in enumerate(articles(spark, [boxed.format(i) for i in range(4)])))


def test_text_beside_the_largest_part_is_kept(spark):
    page = '<body><div class="top">Our site</div><div class="post"><h1>Heading {0}</h1><div class="body"><p>long text {0} %s</p></div></div></body>' % ("word " * 40).strip()
    other = '<body><div class="top">Our site</div><div class="story">another story</div><div class="post"><div class="body"><p>teaser</p></div></div></body>'
    *got, last = articles(spark, [page.format(i) for i in range(5)] + [other])
    assert [text.split(" word")[0] for text in got] == [f"Heading {i}\nlong text {i}" for i in range(5)]
    assert last == "another story\nteaser"


def test_wrappers_grow_with_the_template_only(spark):
    page = '<body class="single postid-{0}"><div id="top-{0}">Our site</div><div class="post-{0} post"><h2>a {0}</h2>{1}</div></body>'
    made = [("a.example", page.format(i, "<p>x</p><ul><li>y</li></ul><h2>z</h2>" * (i % 7))) for i in range(60)]
    sizes = [len(wrappers.infer(spark.createDataFrame(made[:n], "host string, html string")).first().wrapper) for n in (20, 60)]
    assert sizes[1] < 1.1 * sizes[0]


def test_texts_with_a_common_beginning_are_data(spark):
    page = '<body><div class="text">%s {0}</div><section><p>{0} and a few more words</p><p>again {0}</p></section></body>' % ("same " * 60).strip()
    assert [text.split("\n")[0][-6:] for text in articles(spark, [page.format(i) for i in range(4)])] == [f"same {i}" for i in range(4)]


def test_url_rules_and_reputation(spark):
    made = [(1, "HTTP://Sub.Example.org/es/x?q"), (2, "x://org"), (3, None), (4, "no scheme"), (5, "https://good.com/a#b"), (6, "https://bad.com/a"), (7, "https://new.com/")]
    pages = spark.createDataFrame(made, "page_id long, url string").select("page_id", url_reputation.url_host(F.col("url")).alias("host"), url_reputation.url_path(F.col("url")).alias("path"))
    rule = url_reputation.rule_for(F.col("host"), F.col("path"), ["org/", "example.org/es/"])
    got = {r.page_id: tuple(r)[1:] for r in pages.withColumn("rule", rule).collect()}
    assert got[1] == ("sub.example.org", "/es/x", "example.org/es/") and got[2] == ("org", "", None) and got[3] == got[4] == ("", "", None)
    outcomes = spark.createDataFrame([("good.com", True)] * 50 + [("bad.com", False)] * 50, "host string, good boolean")
    judged = {r.host: r.reputable for r in url_reputation.judge(pages, url_reputation.reputations(outcomes)).collect()}
    assert judged["good.com"] and not judged["bad.com"]
    assert all(r.reputable for r in url_reputation.judge(pages, url_reputation.reputations(outcomes.limit(0))).collect())


def test_sites_under_a_shared_suffix_have_their_own_reputation(spark):
    outcomes = spark.createDataFrame([("www.good.co.uk", True)] * 80 + [("www.bad.co.uk", False)] * 80, "host string, good boolean")
    pages = spark.createDataFrame([("news.good.co.uk",), ("news.bad.co.uk",)], "host string")
    levels = {r.host: (r.domain, r.suffix) for r in url_reputation.with_levels(pages.union(spark.createDataFrame([("a.b.com",)], "host string"))).collect()}
    assert levels == {"news.good.co.uk": ("good.co.uk", "co.uk"), "news.bad.co.uk": ("bad.co.uk", "co.uk"), "a.b.com": ("b.com", "com")}
    judged = {r.host: r.reputable for r in url_reputation.judge(pages, url_reputation.reputations(outcomes)).collect()}
    assert judged == {"news.good.co.uk": True, "news.bad.co.uk": False}
