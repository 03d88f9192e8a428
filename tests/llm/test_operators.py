"""Operators on small tables made up for the tests: odd rows, no rows, and exact small cases."""

import re
from collections import Counter

import numpy as np
import plain
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsift.llm import (
    decontaminate,
    extract,
    language,
    licenses,
    mixing,
    repetition,
    reports,
    reputation,
    simhash,
    substrings,
    tokenstore,
)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, "to be or not to be"), (2, "to be or not to be"), (None, "one two"), (4, None), (5, "..."),
            (6, " ".join(f"word{i % 977} über{i % 311}" for i in range(40, 60)))]
    return spark.createDataFrame(rows, "item_id BIGINT, text STRING")


def rows_of(docs):
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def test_benchmark_on_odd_rows(odd_docs, items):
    known = [tuple(r) for r in items.collect()]
    want = Counter()
    for key, text in rows_of(odd_docs):
        if len(text or "") < 10_000:
            n, hit, ids = plain.benchmark_hits(text, known)
            want[key, n, hit, tuple(i for i in ids if i != "None")] += 1
    for block in (8_000_000, 1):  # one automaton, and one per item
        found = decontaminate.find_benchmark(odd_docs, items, block_bytes=block)
        got = found.where("text IS NULL OR length(text) < 10000").select("doc_id", "n_words", decontaminate.hit_count(), "items").collect()
        assert Counter((a, b, c, tuple(sorted(d))) for a, b, c, d in got) == want
        assert "n_chars" in found.columns
    long = found.where("text LIKE 'word%' AND length(text) > 10000").collect()  # Ü and ü differ: only A-Z is lower-cased
    assert all("6" in r["items"] for r in long)


def test_benchmark_spans_point_into_the_original(spark, items):
    text = "Él said: TO be,\n or -- not to be! Yes."
    docs = spark.createDataFrame([(text,)], "text STRING")
    r = decontaminate.find_benchmark(docs, items).first()
    assert [text[s.start:s.end] for s in r.spans] == ["TO be,\n or -- not to be"]


def test_license_markup_matches_mandatory_words_exactly():
    t = licenses.compile_template("x", "Copyright <<var;3>> All rights <<beginOptional>>hereby fully<<endOptional>> reserved")
    find = lambda s: licenses.find_template(t, plain_words(s), b" " + b" ".join(plain_words(s)) + b" ")
    assert find("(c) Copyright 2020 Ann Lee. All rights reserved") == [(1, 8)]
    assert find("Copyright all rights hereby fully reserved.") == [(0, 6)]
    assert find("Copyright all rights hereby reserved") == []
    assert find("Copyright 1 2 3 4 all rights reserved") == []
    assert find("Copyright x all right reserved") == []


MIT = """Copyright 2020 Ann Lee
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def test_whole_licenses_match_only_with_all_their_conditions(spark):
    evil = "The Software shall be used for Good, not Evil.\nTHE SOFTWARE IS"
    rows = [("mit", MIT), ("json", MIT.replace("THE SOFTWARE IS", evil)), ("", MIT.replace("shall be included", "may be left out")),
            ("", MIT[:300]), ("isc", ISC), ("0bsd", ISC.replace(", provided that\nthe above copyright notice and this permission notice appear in all copies", ""))]
    for r in licenses.find_licenses(spark.createDataFrame(rows, "want STRING, text STRING")).collect():
        assert ",".join(p.label for p in r.places) == r.want


def plain_words(text):
    return [w.encode() for w in plain.words(text)]


def test_licenses_on_odd_rows(odd_docs):
    got = licenses.find_licenses(odd_docs).select("doc_id", "text", "places").collect()
    for r in got:
        if len(r.text or "") < 10_000:
            assert sorted((p.label, p.first) for p in r.places if p.phrase) == sorted(plain.phrase_places(r.text, licenses.PHRASES))


PAGE = ('<html><head><title>no</title></head><body><div class="{frame}"><div id="menu"><a href="/">Home</a></div><p>Every page says this.</p>'
        '<div class="post"><h1>Title {i}</h1><p>First &amp; <b>bold</b>\n  words {i}, long enough to be the main part of this page.<p>Second &lt;part&gt; {i}</div>'
        '<div class="comments"><p>Nice!</p></div><form>Name</form></div><footer>End</footer></body></html>')


def test_pages_without_article_use_the_template_of_their_host(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i=i, frame="wrap")) for i in range(8)]
    rows += [(90, None, None), (91, "http://a.example/x", ""), (92, "nohost", "<p>Only & text"), (93, "http://b.example/", "<script>1<2</script>")]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING").withColumnRenamed("page_id", "slot_id")
    got = {r.slot_id: r.main_text for r in extract.extract_text(pages).collect()}
    assert got[3] == "Title 3\n\nFirst & bold words 3, long enough to be the main part of this page.\n\nSecond <part> 3"
    assert (got[90], got[91], got[92], got[93]) == ("", "", "Only & text", "")


def texts_of(spark, bodies):
    rows = [(i, f"http://a.example/{i}", None if b is None else f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    return [r.main_text for r in extract.extract_text(spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")).orderBy("page_id").collect()]


LONG_PART = "The story of number {i} goes on for a while, so that most of the text stands here."


def test_teaser_in_an_article_tag_does_not_replace_the_body(spark):
    page = f"<article><p>Read more {{i}}</p></article><div class='body'><p>{LONG_PART}</p></div>"
    assert texts_of(spark, [page.format(i=i) for i in range(6)]) == [LONG_PART.format(i=i) for i in range(6)]
    usual = [f"<article><p>{LONG_PART.format(i=i)}</p></article>" for i in range(8)]
    assert texts_of(spark, [*usual, page.format(i=8)])[7:] == [LONG_PART.format(i=7), LONG_PART.format(i=8)]


@pytest.mark.parametrize("n", [1, 8])
def test_names_of_furniture_do_not_remove_the_article(spark, n):
    page = (f"<div class='content-sidebar-wrap'><main><div class='entry-header'><h1>Title {{i}}</h1></div><p>{LONG_PART}</p>"
            "<div class='comments'><p>Nice {i}!</p></div></main><div class='sidebar'>Other {i}</div></div>")
    assert texts_of(spark, [page.format(i=i) for i in range(n)]) == [f"Title {i}\n\n{LONG_PART.format(i=i)}" for i in range(n)]


def test_names_of_furniture_need_a_recurring_container(spark):
    pages = [f"<main><p>{LONG_PART.format(i=i)}</p></main>" for i in range(8)]
    pages[3] = pages[3].replace("</main>", "<div class='related-work'><p>Earlier studies.</p></div></main>")
    assert texts_of(spark, pages)[3] == LONG_PART.format(i=3) + "\n\nEarlier studies."


@pytest.mark.parametrize("odd", [None, "", "<p>Error 500</p>"])
def test_notices_go_although_one_page_lacks_them(spark, odd):
    page = f"<div class='post'><p>Support our work.</p><p>{LONG_PART}</p></div>"
    assert texts_of(spark, [odd, *(page.format(i=i) for i in range(1, 9))])[1:] == [LONG_PART.format(i=i) for i in range(1, 9)]


@given(st.lists(st.sampled_from("abc"), max_size=40))
@settings(max_examples=150, deadline=None)
def test_repeat_lengths_equal_brute_force(letters):
    codes = np.array([ord(c) for c in letters] + [0])
    n = len(letters)
    want = [max((next((k for k in range(n) if i + k >= n or j + k >= n or letters[i + k] != letters[j + k]), 0)
                 for j in range(n) if j != i), default=0) for i in range(n)]
    assert repetition.repeat_lengths(codes)[:n].tolist() == want


def test_repetition_on_odd_rows(odd_docs):
    got = repetition.measure_repetition(odd_docs).select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    for r in got:
        assert tuple(r[2:]) == plain.repetition(r.text)


def test_mixing_on_odd_rows(odd_docs):
    got = mixing.mix_sources(odd_docs).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in got)


@pytest.mark.parametrize("n_rare", [1, 40])
def test_rare_source_of_short_texts_meets_its_target_over_many_shards(spark, n_rare):
    rows = [(i, "word " * 300, "common") for i in range(400)] + [(1000 + i, "word " * 12, "rare") for i in range(n_rare)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING")
    got = mixing.mix_sources(docs, shard_docs=10).groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert {r.source: r["sum(taken)"] for r in got} == {r.source: round(r.target) for r in got}
    assert {r.source: r.target for r in got}["rare"] == 24 * n_rare


def test_unknown_hosts_borrow_from_their_domain(spark):
    outcomes = spark.createDataFrame([("a.bad.test", False)] * 60 + [("b.good.test", True)] * 60 + [("x.good.test", None)], "host STRING, good BOOLEAN")
    pages = spark.createDataFrame([(1, "http://new.bad.test/x"), (2, "http://new.good.test/x"), (3, None), (3, "no scheme"), (None, "HTTP://A.BAD.test?q")],
                                  "page_id INT, url STRING")
    got = {(r.page_id, r.host): r.verdict for r in reputation.judge_urls(pages, outcomes, [], least_rate=0.4).collect()}
    assert got[None, "a.bad.test"] == "block" and got[2, "new.good.test"] == "allow" and got[3, ""] == "allow" and len(got) == 4
    assert reputation.judge_urls(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == 5


def test_sites_under_a_shared_suffix_are_judged_apart(spark):
    outcomes = spark.createDataFrame([("www.bad.co.uk", False)] * 300 + [(f"www.site{i}.co.uk", True) for i in range(30)], "host STRING, good BOOLEAN")
    hosts = ["new.bad.co.uk", "www.site3.co.uk", "new.site3.co.uk:80", "co.uk", "a.b.example.com", "localhost", ""]
    known = spark.createDataFrame([(h,) for h in hosts], "host STRING")
    parts = known.select("host", reputation.host_suffix(known.host, 1), reputation.host_suffix(known.host)).collect()
    assert [tuple(r)[1:] for r in parts] == [("bad.co.uk", "co.uk"), ("site3.co.uk", "co.uk"), ("site3.co.uk", "co.uk"), ("co.uk", "co.uk"),
                                             ("example.com", "com"), ("localhost", "localhost"), ("", "")]
    rate = {r.host: r.rate for r in reputation.host_reputation(outcomes, known).collect()}
    assert rate["new.bad.co.uk"] < rate["co.uk"] < rate["new.site3.co.uk:80"] < rate["www.site3.co.uk"]


def test_clearly_bad_host_is_blocked_by_default(spark):
    outcomes = spark.range(12_000).selectExpr("if(id % 4 = 0, 'bad.test', concat('site', id % 30, '.test')) AS host",
                                              "pmod(xxhash64(id), 10) < if(id % 4 = 0, 3, 9) AS good")
    pages = spark.createDataFrame([(1, "http://bad.test/x"), (2, "http://site3.test/x"), (3, "http://new.test/x")], "page_id INT, url STRING")
    got = {r.page_id: r.verdict for r in reputation.judge_urls(pages, outcomes, []).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_substrings_on_odd_rows(odd_docs):
    short = odd_docs.where("text IS NULL OR length(text) < 10000").dropDuplicates(["text"])
    texts = [r.text for r in short.collect()]
    for length in (50, 200):
        got = substrings.remove_repeats(short, length=length).collect()
        want = dict(zip(texts, plain.repeats_removed(texts, length), strict=True))
        for r in got:
            n, gone, runs, _ = want[r.text]
            assert (len(r.kept_bytes), len(r.removed)) == (n - gone, runs)
    assert substrings.remove_repeats(odd_docs).where("length(text) > 10000 AND length(kept_bytes) > 60").count() == 0


def test_languages_on_odd_rows(odd_docs, no_docs):
    model = language.fit_languages(odd_docs)
    got = language.identify_languages(odd_docs, model).collect()
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1
    none = language.fit_languages(no_docs)
    assert {r.lang_pred for r in language.identify_languages(odd_docs, none).collect()} == {"und"}


@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), max_size=3000))
@settings(max_examples=60, deadline=None)
def test_packed_numbers_round_trip(numbers):
    assert tokenstore.unpack(tokenstore.pack(np.array(numbers, np.uint32))).tolist() == numbers


def test_near_copies_on_odd_rows(odd_docs):
    prints = [(key, plain.simhash(text)) for key, text in rows_of(odd_docs)]
    want = Counter((key, f"{p:016x}", c) for (key, p), c in zip(prints, plain.components(prints), strict=True))
    got = simhash.group_near_copies(odd_docs).select("doc_id", simhash.hex_digits("fingerprint"), "component_id").collect()
    assert Counter(map(tuple, got)) == want


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4)), min_size=1, max_size=60))
@settings(max_examples=80, deadline=None)
def test_gray_index_links_what_is_close(seeds):
    codes = sorted({c for seed, bits in seeds for c in (seed, seed ^ sum(1 << b for b in bits))})
    index = simhash.GrayIndex(np.zeros(len(codes), np.int64), np.array(codes, np.uint64))
    root = index.components(3)
    want = plain.components(list(enumerate(codes)))
    got = {int(c): int(r) for c, r in zip(index.codes, root, strict=True)}
    assert all((got[a] == got[b]) == (want[i] == want[j]) for i, a in enumerate(codes) for j, b in enumerate(codes))


def test_empty_tables(no_docs, items):
    assert decontaminate.find_benchmark(no_docs, items.limit(0)).count() == 0
    assert licenses.find_licenses(no_docs).count() == repetition.measure_repetition(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == substrings.remove_repeats(no_docs).count() == 0
    assert simhash.group_near_copies(no_docs).count() == reports.encode_documents(no_docs).count() == 0
    pages = no_docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    assert extract.extract_text(pages).count() == 0
    assert reputation.judge_urls(pages, pages.selectExpr("url AS host", "true AS good"), []).count() == 0


def test_pipeline_stages_keep_columns_and_clean_rows(odd_docs, items, tmp_path, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_docs
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(odd_docs.sparkSession, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    assert pipeline.STAGES[-1][1](odd_docs.sparkSession, docs, str(tmp_path)).count() == docs.count() > 0


def test_an_article_on_many_pages_of_a_host_stays(spark):
    article = f"<article><h1>News</h1><p>{LONG_PART.format(i=0)}</p></article>"
    kept = f"News\n\n{LONG_PART.format(i=0)}"
    assert texts_of(spark, [article] * 6) == [kept] * 6  # the same page under six addresses
    related = [f"{article}<aside>Read {i}</aside><footer>End</footer>" for i in range(6)]
    assert texts_of(spark, related) == [kept] * 6


def test_pages_without_closed_head_keep_their_text(spark):
    rows = [(i, "http://a.example/", f"<html><head><title>no</title><style>p{{}}</style>{end}<p>{LONG_PART}") for i, end in enumerate(("", "<body>", "</head>"))]
    got = extract.extract_text(spark.createDataFrame(rows, "slot INT, url STRING, html STRING")).collect()
    assert {r.main_text for r in got} == {LONG_PART} and got[0].slot in (0, 1, 2)


def test_one_row_of_each_group_of_near_copies_stays(spark, odd_docs):
    text = "some words that say one thing at length and then go on to say it all over again"
    rows = [(1, text), (5, text), (5, "quite another text, with the same id as a copy of the first one"), (None, text), (None, "no id at all, but nothing like it"),
            (None, "no id at all, but nothing like it"), (7, "quite another text, with the same id as a copy of the first one")]
    docs = spark.createDataFrame(rows, "place BIGINT, fingerprint STRING")
    left = simhash.drop_near_copies(docs, doc_id="place", text="fingerprint").collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], rows[2], rows[4]])
    stay = simhash.drop_near_copies(odd_docs)
    assert stay.columns == odd_docs.columns
    assert simhash.drop_near_copies(stay).count() == stay.count() < odd_docs.count() / 2 + 1


def test_free_licences_are_not_called_proprietary(spark):
    bsd = "Copyright (c) 2020 Someone. All rights reserved. " + licenses.BSD_GRANT + licenses.BSD_DISCLAIMER
    own = "Copyright 2020 Someone. All rights reserved."
    got = licenses.find_licenses(spark.createDataFrame([(re.sub("<<var;[0-9]+>>", "x", bsd),), (own,)], "text STRING")).collect()
    assert [{p.label for p in r.places} for r in got] == [{"bsd"}, {"proprietary"}]
