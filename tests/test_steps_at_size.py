"""Steps whose memory and plans must not grow with the number of posts or rounds."""

import math
import random
from datetime import datetime, timedelta

from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.sql import functions as F

from botsift.operators import behaviour, graph
from botsift.operators import terms as tm
from botsift.operators import textmodel as txm
from botsift.operators.stopwords import StopList
from botsift.plans import text, topics


def test_terms_are_counted_inside_each_post(spark, capsys):
    rows = [(1, "x", ["b", "a", "b", "b"]), (2, "y", []), (3, "x", None), (4, "y", ["c"])]
    posts = spark.createDataFrame(rows, "id int, side string, tokens array<string>")
    counts = tm.term_counts(posts, "id", F.col("tokens"), keep=["side"])
    assert sorted(map(tuple, counts.collect())) == [(1, "x", "a", 1), (1, "x", "b", 3), (4, "y", "c", 1)]
    capsys.readouterr()
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_weighted_terms_are_joined_without_sorting_them(spark, capsys, tmp_path):
    rows = [(1, datetime(2015, 1, 1), "love the sun"), (2, datetime(2015, 1, 1), "love"), (3, datetime(2015, 1, 1), None)]
    spark.createDataFrame(rows, "tweet_id bigint, ingested_at timestamp, text string").write.parquet(f"{tmp_path}/tweets.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    found = text.tfidf(spark, str(tmp_path))
    assert {(r.tweet_id, r.term, r.tf) for r in found.collect()} == {(1, "love", 1), (1, "sun", 1), (2, "love", 1)}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [term" in plan and "SortMergeJoin [term" not in plan


def test_repeated_and_missing_tokens_are_counted(spark, capsys):
    rows = [(1, ["b", None, "a", "b", None, "b"]), (1, ["a"]), (None, ["c", "c"]), (2, [None]), (3, [""]), (4, []), (5, None)]
    posts = spark.createDataFrame(rows, "id int, tokens array<string>")
    counts = tm.term_counts(posts, "id", F.col("tokens"))
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [(1, None, 2), (1, "a", 1), (1, "b", 3), (1, "a", 1), (None, "c", 2), (2, None, 1), (3, "", 1)], key=str)
    capsys.readouterr()
    counts.select("id", "term").explain()
    assert "lambda" not in capsys.readouterr().out  # who needs no counts does not pay for them


def test_common_terms_are_weighted_without_a_shuffle(spark, capsys, tmp_path):
    texts = ["love the sun", "love love", "love lol", "sun", None, ""]
    rows = [(i, datetime(2015, 1, 1), t) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[0]], "tweet_id bigint, ingested_at timestamp, text string").write.parquet(f"{tmp_path}/tweets.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    weight = {"love": math.log(7 / 4), "sun": math.log(7 / 3), "lol": math.log(7 / 2)}
    expected = [(0, "love", 1), (0, "sun", 1), (1, "love", 2), (2, "lol", 1), (2, "love", 1), (3, "sun", 1)]
    for common in (1, 2, 3, 50_000):  # no term is common, one, two, all of them
        found = sorted(text.tfidf(spark, str(tmp_path), common).collect())
        assert [r[:3] for r in found] == expected
        assert all(abs(r.tfidf - r.tf * weight[r.term]) < 1e-12 for r in found)
    capsys.readouterr()
    text.tfidf(spark, str(tmp_path)).explain()
    assert "BroadcastHashJoin [term" in capsys.readouterr().out


def test_vocabulary_counts_terms_and_their_posts(spark):
    rows = [(1, ["b", "a", "b", "The"]), (2, []), (3, None), (4, ["b", "the"])]
    posts = spark.createDataFrame(rows, "id int, tokens array<string>")
    stops = StopList(spark.createDataFrame([("THE",)], "word string"))
    vocab = txm.fit_vocabulary(posts, ["id"], F.col("tokens"), stops, min_df=1)
    assert sorted(map(tuple, vocab.table.collect())) == [(0, "b", 3, 2), (1, "a", 1, 1)]


def test_models_share_the_vectors_of_their_posts(spark, monkeypatch):
    # Made-up posts.
    rows = [(1, ["love", "lol"], 0), (2, ["love"], 0), (3, ["buy", "lol"], 1), (4, ["buy", "now"], 1), (5, [], 1)]
    posts = spark.createDataFrame(rows, "id int, tokens array<string>, class int")
    vocab = txm.fit_vocabulary(posts, ["id"], F.col("tokens"), StopList(spark.createDataFrame([], "word string")), min_df=1)
    written, write = [], txm.kept
    monkeypatch.setattr(txm, "kept", lambda df: written.append(df) or write(df))
    models = dict(zip((0.001, 0.1), txm.fit_penalties(posts, vocab, (0.001, 0.1))))
    assert len(written) == 1
    models[1.0] = txm.fit_logistic(posts, txm.fit_vocabulary(posts.where("id < 5"), ["id"], F.col("tokens"), StopList(
        spark.createDataFrame([("lol",)], "word string")), min_df=1), reg=1.0)
    found = {(r.penalty, r.id): r.probability for r in txm.score_with_each(models, posts, "penalty").collect()}
    alone = {(reg, r.id): r.probability for reg, model in models.items() for r in txm.score_logistic(model, posts).collect()}
    assert found == alone and len(set(found.values())) > 3


def test_topics_are_judged_by_the_words_of_each_post(spark, monkeypatch, tmp_path):
    # Made-up posts on two subjects.
    draw, subjects = random.Random(3), (["goal", "match", "team", "win"], ["vote", "law", "party", "poll"])
    rows = [(i, datetime(2015, 1 + i % 3, 1), datetime(2015, 6, 1), "it", "1", " ".join(draw.choices(subjects[i % 2], k=12))) for i in range(120)]
    spark.createDataFrame(rows, "tweet_id bigint, created_at timestamp, ingested_at timestamp, lang string, label string, text string").write.parquet(
        f"{tmp_path}/tweets.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    judged, judge = [], topics.log_perplexity

    def both(model, posts):
        own = judge(model, posts)
        judged.append((own, whole(model, posts), model.vocabSize()))
        return own

    whole = LDAModel.logPerplexity
    monkeypatch.setattr(topics, "log_perplexity", both)
    monkeypatch.setattr(LDAModel, "logPerplexity", None)
    found = topics.run_bot_topics(spark, str(tmp_path), f"{tmp_path}/out", topics=(2, 3), terms=2, min_df=1, max_iter=5).collect()
    assert len(judged) == 2 and all(abs(own - spark_s) < 0.005 * spark_s and size == 8 for own, spark_s, size in judged)
    assert len({r.topic for r in found}) == LocalLDAModel.load(f"{tmp_path}/out/model").getK()
    assert abs(sum(r.posts for r in found) - 120) < 1e-6


def test_flow_is_planned_in_short_chains(spark, capsys, monkeypatch):
    joins, write = [], graph.kept

    def watched(df):
        capsys.readouterr()
        df.explain()
        joins.append(capsys.readouterr().out.count("Join"))
        return write(df)

    monkeypatch.setattr(graph, "kept", watched)
    links = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "a int, b int, share double")
    start = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "node int, value double")
    found = {r["node"]: r["value"] for r in graph.settled_flow(links, start, damping=0.5).collect()}
    assert found == {1: 1.0, 2: 1.5, 3: 1.75}
    assert max(joins) <= 5


def test_stretches_are_written_once_whatever_their_lengths(spark, monkeypatch):
    # Made-up accounts: pairs that do the same for 20 to 59 actions, each pair for another length.
    draw, spelled = random.Random(5), {}
    for pair in range(40):
        same = "".join(draw.choices("ACR", k=20 + pair))
        for user in (2 * pair, 2 * pair + 1):
            spelled[user] = "".join(draw.choices("ACR", k=5)) + same + "".join(draw.choices("ACR", k=5))
    spelled |= {100: "A" * 700, 101: "A" * 600 + "C", 102: "A" * 600, 103: "", 104: "X"}
    start = datetime(2015, 1, 1)
    rows = [(u, start + timedelta(minutes=i), i, letter) for u, text in spelled.items() for i, letter in enumerate(text)]
    written, write = [], behaviour.kept

    def watched(df):
        out = write(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(behaviour, "kept", watched)
    found = {r.user_id: (r.shared, r.twin) for r in behaviour.shared_stretches(
        spark.createDataFrame(rows, "user_id bigint, at timestamp, id bigint, letter string")).collect()}
    assert found.keys() == spelled.keys() - {103}
    for user, text in spelled.items():
        n = next((n for n in range(len(text), 0, -1) if any(
            text[i:i + n] in other for i in range(len(text) - n + 1) for u, other in spelled.items() if u != user)), 0)
        if n:
            mine = {text[i:i + n] for i in range(len(text) - n + 1)}
            assert found[user] == (n, min(u for u, other in spelled.items() if u != user and any(s in other for s in mine)))
    assert found[104] == (0, None)
    assert sum(written) < 2 * len(rows)
