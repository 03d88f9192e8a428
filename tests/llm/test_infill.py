"""Fill-in-the-middle texts against their plain definition, and back."""

import hashlib
from collections import Counter

import plain

from botsift.llm import infill


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_odd_texts_come_back(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(1, "holds <P> a marker\nand lines"), (2, "ends in a cut marker <P"), (3, "x" * 200_000 + "é" * 80_000),
                                   (4, "line\n" * 50_000), (None, "a\nb"), (None, "a\nb"), (None, "c\nd\n")], "doc_id BIGINT, text STRING")
    docs = odd_docs.select("doc_id", "text").union(extra).withColumnRenamed("text", "piece").withColumnRenamed("doc_id", "place")
    pieces = infill.move_middles(docs, doc_id="place", text="piece")
    rows = [(r.place, r.piece, plain.infill(r.place, r.piece)) for r in docs.collect()]
    want = Counter((key, *made[:4], digest(made[4]), digest(text)) for key, text, made in rows)
    assert Counter(map(tuple, infill.restore_texts(pieces).collect())) == want
    outputs = Counter((key, made[1], made[4]) for key, _, made in rows)
    assert Counter(map(tuple, infill.output_texts(pieces).collect())) == outputs
    assert infill.restore_texts(infill.move_middles(no_docs)).count() == 0


def test_rates_decide_the_forms(spark):
    docs = spark.createDataFrame([(i, f"one\ntwo {i}\nthree") for i in range(400)], "doc_id BIGINT, text STRING")
    forms = Counter(r.form for r in infill.restore_texts(infill.move_middles(docs, rate=50, suffix_first=0)).collect())
    assert set(forms) == {"plain", "psm"} and 140 < forms["plain"] < 260
    assert {r.form for r in infill.restore_texts(infill.move_middles(docs, rate=100, suffix_first=100)).collect()} == {"spm"}


def test_pieces_are_whole_lines_unless_a_line_is_longer():
    assert list(infill.line_pieces(b"ab\ncd\nefghij\nk", 6)) == [b"ab\ncd\n", b"efghij", b"\nk"]
    assert list(infill.line_pieces(b"", 6)) == [b""]
