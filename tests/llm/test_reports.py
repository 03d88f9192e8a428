"""Reports over the given tables, compared with plain versions of their definitions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import plain
import pytest

from botsift.llm import licenses, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, base):
    return [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_benchmark_passages(spark, base, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    windows = {tuple(w[k:k + 10]) for _, t in items for w in [plain.words(t)] for k in range(max(1, len(w) - 9))}
    want = []
    for key, text, *_ in docs:
        ws = plain.words(text)
        suspect = any(tuple(ws[k:k + 10]) in windows for k in range(len(ws))) or any(len(w) < 10 for w in windows)
        n, hit, ids = plain.benchmark_hits(text, items) if suspect else (len(ws), 0, [])
        want.append((key, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0))
    got = reports.benchmark_passages(spark, base).collect()
    assert bag(got) == bag(want) and any(r.contaminated for r in got)


def test_license_notices(spark, base, docs):
    want = []
    for key, text, *_ in docs:
        places = plain.phrase_places(text, licenses.PHRASES)
        starts = [at for _, at in places]
        want.append((key, len(plain.words(text)), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for x, _ in places}))))
    got = reports.license_notices(spark, base).collect()
    assert got[0].__fields__[:2] == ["doc_id", "n_words"] and bag(r[:6] for r in got) == bag(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_repetition_verdicts(spark, base, docs):
    got = reports.repetition_verdicts(spark, base).collect()
    want = [(key, *plain.repetition(text)) for key, text, *_ in docs]
    assert bag(r[:6] for r in got) == bag(want)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_source_mix(spark, base, docs):
    sizes = defaultdict(int)
    for _, text, _, source in docs:
        sizes[source] += len(plain.SPACED.findall(text or ""))
    targets = plain.source_targets(sizes)
    got = reports.source_mix(spark, base).collect()
    by_size = {(n, round(targets[s], 3)): s for s, n in sizes.items()}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[by_size[r.source_size, round(r.target, 3)]] += r.taken
    assert len(got) == len(docs)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 64 + 0.01 * target
    assert bag(got) == bag(reports.source_mix(spark, base).collect())


def test_repeated_substrings(spark, base, docs):
    docs_here = docs if len(docs) <= 300 else docs
    want = [(key, *row) for (key, *_), row in zip(docs_here, plain.repeats_removed([t for _, t, *_ in docs_here], 200), strict=True)]
    assert bag(reports.repeated_substrings(spark, base).collect()) == bag(want)


def test_document_languages(spark, base, docs):
    langs = {key: lang for key, _, lang, _ in docs}
    got = reports.document_languages(spark, base).collect()
    assert len(got) == len(docs)
    held = [r for r in got if r.held_out]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    judged = [r for r in held if langs[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in judged) >= 0.97 * len(judged) > 0


def test_document_tokens(spark, base, docs):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], reports.TOKENIZER))
    want, start = [], 0
    for key, text, *_ in sorted(docs, key=lambda d: d[0]):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert bag(reports.document_tokens(spark, base).collect()) == bag(want)


def test_near_copies(spark, base, docs):
    prints = [(key, plain.simhash(text)) for key, text, *_ in docs]
    want = [(key, f"{p:016x}", c) for (key, p), c in zip(prints, plain.components(prints), strict=True)]
    assert bag(reports.near_copies(spark, base).collect()) == bag(want)


def test_page_texts(spark, base, docs):
    """Each page's article is the document that its address names: below a headline, its words come out whole, and nothing else."""
    texts = {key: text for key, text, *_ in docs}
    pages = {r.page_id: r for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    got = reports.page_texts(spark, base).collect()
    assert len(got) >= len(pages)
    compared = 0
    for r in got:
        assert r.n_chars == len(r.text)
        if pages[r.page_id].html is None:
            assert r.text == ""
        elif number := re.search(r"/(\d+)/?(?:\.html)?(?:[?#].*)?$", r.url or ""):
            article = " ".join((texts.get(int(number[1])) or "").split())
            if article:
                compared += 1
                whole = " ".join(r.text.split())
                assert whole.endswith(article) and len(whole) < len(article) + 200
    assert compared >= 40


def test_url_verdicts(spark, base):
    got = reports.url_verdicts(spark, base).collect()
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = rest.replace("?", "/").replace("#", "/").partition("/")[0]
        path = rest[len(host):].partition("#")[0].partition("?")[0]
        assert (r.host, r.path) == (host.translate(plain.UPPER), path)
        fits = [x for x in rules for d, _, p in [x.partition("/")] if (r.host == d or r.host.endswith("." + d)) and path.startswith("/" + p)]
        assert r.rule == max(fits, key=len, default=None)
        assert r.verdict in ("allow", "block") and (r.rule is None or r.verdict == rules[r.rule])


def test_toxicity_scores(spark, data_root):
    """Held-out accuracy: toxic documents score higher than others."""
    base = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    got = reports.toxicity_scores(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in got)
    held = sorted((r.score, toxic[r.doc_id]) for r in got if r.held_out and toxic.get(r.doc_id) is not None)
    ranks = defaultdict(list)
    for place, (score, _) in enumerate(held):
        ranks[score].append(place)
    ones = [sum(ranks[s]) / len(ranks[s]) for s, y in held if y == 1]
    auc = (sum(ones) - len(ones) * (len(ones) - 1) / 2) / (len(ones) * (len(held) - len(ones)))
    assert auc >= 0.93
    assert sum(s < 0.5 for s, y in held if y == 0) >= 0.97 * (len(held) - len(ones))


def test_infill_texts(spark, base, docs):
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = [(key, *row[:4], digest(row[4]), digest(text)) for key, text, *_ in docs for row in [plain.infill(key, text)]]
    assert bag(reports.infill_texts(spark, base).collect()) == bag(want)
