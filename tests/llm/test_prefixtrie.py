"""The conversation trie against its plain definition."""

from collections import Counter

import plain
from hypothesis import given, settings
from hypothesis import strategies as st

from botsift.llm import prefixtrie


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), min_size=1, max_size=40), st.integers(1, 10))
def test_trie_holds_every_prefix_once(words, batch):
    trie, members = prefixtrie.ZFastTrie(), {}
    rows = []
    for key, word in enumerate(words):
        path = [b"".join(c.encode() for c in word[:d + 1]) for d in range(len(word))]
        rows.append((key, path, [d + 1 for d in range(len(word))]))
        for prefix in [b"", *path]:
            members.setdefault(prefix, []).append(key)
    for at in range(0, len(rows), batch):
        trie.insert(rows[at:at + batch])
    want = Counter((p, p[:-1] if p else None, len(p), len(p), min(k), len(k)) for p, k in members.items())
    assert Counter(trie.nodes()) == want
    assert len(trie.handles) <= 2 * len({tuple(w) for w in words})


def build(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING, prefix INT")
    return prefixtrie.build_trie(turns, None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id BIGINT"))


def test_odd_conversations(spark):
    # Made-up turns: nulls, an opening that most share, equal conversations, ids without turns, and a very long one.
    said = {c: [("user", "hello"), ("bot", "hi")] + [("user", f"q{c % 7}")] * (c % 3) for c in range(3, 200)}
    said |= {200: [("", "")], 201: [("", ""), ("user", "é")], 202: [], 203: [], 204: [("user", "hello")] * 300, 205: [("user", "")], 206: [("use", "r")]}
    rows = [(c, None if t == 0 else t, r or None, x or None, "extra", 1) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    got = build(spark, [*rows, (None, 1, "user", "no id", "", 0)], said).collect()
    assert Counter(map(tuple, got)) == Counter(plain.trie(said))


def test_no_conversations(spark):
    assert build(spark, []).count() == 0
    assert [tuple(r)[:7] for r in build(spark, [], [4, 9]).collect()] == [(4, 0, None, 2, 0, 1, 0)]


def test_small_tries_and_chunks_merge(spark, monkeypatch):
    said = {c: [("u", "a")] * (c % 4) for c in range(60)}
    rows = [(c, t, r, x, None, None) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    monkeypatch.setattr(prefixtrie, "TRIE_TURNS", 3)
    monkeypatch.setattr(prefixtrie, "BATCH", 2)
    monkeypatch.setattr(prefixtrie, "ENDS_CHUNK", 2)
    assert Counter(map(tuple, build(spark, rows, said).collect())) == Counter(plain.trie(said))
