"""CSV round trips, versioned merges and streaming restarts on rows built here."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.operators import sampling
from botsift.sources import csv, versioned
from botsift.streaming import jobs

UTC = datetime.timezone.utc

# Made-up posts for the test: line breaks, carriage returns, quotes, commas,
# outer spaces, empty and missing values, non-ASCII text and emoji.
ODD_TEXTS = ["a\r\nb", "\rcr only\r", "  outer  ", "", None, 'say "hi", then', "é😀 ñ", "line\nbreak\n", '"', ",",
             "tab\there", "NaN", "null"]


def odd_posts(spark):
    rows = [(i, 100 + i % 3, t, [" 1", "0 ", "1.0", "", None, "bot"][i % 6], ["it", None, "en"][i % 3])
            for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[0])  # an exact repeat
    return spark.createDataFrame(rows, "tweet_id bigint, user_id bigint, text string, label string, lang string")


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_csv_round_trip_is_lossless(spark):
    df = odd_posts(spark)
    path = fresh("csv-") + "/out"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(open(os.path.join(path, f), encoding="utf-8").read().startswith('"tweet_id"') for f in files)


def test_csv_strings_keep_null_and_empty_apart(spark):
    df = odd_posts(spark)
    path = fresh("csv-") + "/out"
    csv.write_csv(df, path)
    raw = csv.read_csv_strings(spark, path)
    assert raw.columns == df.columns
    got = {r.tweet_id: r.text for r in raw.collect()}
    assert got["3"] == "" and got["4"] is None and got["0"] == "a\r\nb"


def test_typed_label_and_inference(spark):
    df = odd_posts(spark)
    path = fresh("csv-") + "/out"
    csv.write_csv(df, path)
    typed = csv.label_fields(csv.read_csv_strings(spark, path))
    got = {(r.label, r.label_invalid) for r in typed.collect()}
    assert got == {(1, False), (0, False), (None, True), (None, False)}
    kinds = {r.column_name: r.inferred_type for r in csv.infer_types(csv.read_csv_strings(spark, path)).collect()}
    assert kinds == {"tweet_id": "bigint", "user_id": "bigint", "text": "string", "label": "string",
                     "lang": "string"}


def test_ingest_quarantines_bad_records(spark):
    schema = T.StructType([T.StructField("tweet_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("ingested_at", T.TimestampType()), T.StructField("lang", T.StringType())])
    rows = [("1", "ok", "2015-01-02T03:04:05.123456Z", "it"), ("x2", "bad id", "2015-01-02T03:04:05Z", "en"),
            ("3", "no time", None, None), ("4", "multi\nline", "2015-02-01T00:00:00.000001Z", None)]
    src = fresh("ingest-")
    csv.write_csv(spark.createDataFrame(rows, "tweet_id string, text string, ingested_at string, lang string"),
                  src + "/in")
    out = src + "/out"
    good = csv.ingest_csv(spark, src + "/in", out, schema, ["tweet_id", "ingested_at"], "lang")
    assert sorted(r.tweet_id for r in good.collect()) == [1, 4]
    assert {r.tweet_id: r.text for r in good.collect()}[4] == "multi\nline"
    bad = spark.read.parquet(out + "/quarantine").collect()
    assert sorted(r.record for r in bad) == ['"3","no time",,', '"x2","bad id","2015-01-02T03:04:05Z","en"']
    counts = spark.read.parquet(out + "/counts").first()
    assert (counts.good, counts.bad) == (2, 2)
    assert os.path.isdir(out + "/table/lang=it") and os.path.isdir(out + "/table/lang=__HIVE_DEFAULT_PARTITION__")


def test_ingest_keeps_the_text_of_bad_records(spark):
    # Made-up records: odd quoting, too few and too many fields, line breaks, a lone field.
    bad = ['"x1",plain,"en","MORE"', 'x2,plain,en', ',"no id\r\n, two lines","en"', 'lone', '"x3","say ""hi""",', 'x4,,,']
    good = ['1,plain,""', '"2","two\nlines",', '3,"surplus",en,more', '"4","\x01","(empty)"']
    src = fresh("ingest-")
    with open(src + "/posts.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(["id,text,lang", *bad, *good]) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())])
    rows = csv.ingest_csv(spark, src + "/posts.csv", src + "/out", schema, ["id"], "lang")
    assert sorted(map(tuple, rows.collect())) == [
        (1, "plain", ""), (2, "two\nlines", None), (3, "surplus", "en"), (4, "\x01", "(empty)")]
    assert sorted(r.record for r in spark.read.parquet(src + "/out/quarantine").collect()) == sorted(bad)


def test_ingest_parses_each_record_once(spark, monkeypatch):
    # Made-up records: a repeated row, a missing id, an empty and a missing text.
    lines = ['"1","a","it"', '"1","a","it"', ',"no id","it"', '"x","odd id",', '"2","",', '"3",,""']
    src = fresh("ingest-")
    with open(src + "/posts.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(["id,text,lang", *lines]) + "\n")
    parsed, read = spark.sparkContext.accumulator(0), csv.read_records

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(csv, "read_records", lambda *where: read(*where).mapInArrow(counted, "record string"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())])
    for out, partition_by in (("/parts", "lang"), ("/whole", None)):
        parsed.value = 0
        rows = csv.ingest_csv(spark, src + "/posts.csv", src + out, schema, ["id"], partition_by)
        assert sorted(map(tuple, rows.collect()), key=str) == [(1, "a", "it"), (1, "a", "it"), (2, "", None), (3, None, "")]
        assert parsed.value == len(lines)
        assert spark.read.parquet(src + out + "/counts").collect() == [(4, 2)]


def test_ingest_of_files_without_records(spark):
    src = fresh("ingest-")
    with open(src + "/posts.csv", "w", encoding="utf-8") as f:
        f.write("id,lang\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("lang", T.StringType())])
    for _ in range(2):
        assert csv.ingest_csv(spark, src + "/posts.csv", src + "/out", schema, ["id"], "lang").collect() == []
        assert spark.read.parquet(src + "/out/counts").collect() == [(0, 0)]


def _posts(spark, rows):
    return spark.createDataFrame(rows, "tweet_id bigint, ingested_at timestamp, n int")


def ts(day):
    return datetime.datetime(2015, 1, day, tzinfo=UTC)


def test_versioned_merge_is_idempotent(spark):
    root = fresh("table-") + "/t"
    versioned.write_version(spark, root, _posts(spark, [(1, ts(1), 1), (2, ts(1), 1)]))
    batch = _posts(spark, [(2, ts(3), 5), (2, ts(2), 4), (3, ts(2), 1), (3, ts(2), 1), (1, ts(1), 1)])
    once = sorted(versioned.merge_keyed(spark, root, batch).collect())
    twice = sorted(versioned.merge_keyed(spark, root, batch).collect())
    assert once == twice
    assert [(r.tweet_id, r.n) for r in once] == [(1, 1), (2, 5), (3, 1)]


def test_uncommitted_version_is_ignored(spark):
    root = fresh("table-") + "/t"
    versioned.write_version(spark, root, _posts(spark, [(1, ts(1), 1)]))
    os.makedirs(root + "/v=00000002")  # a write that stopped before its commit
    assert versioned.current_path(spark, root).endswith("v=00000001")
    merged = versioned.merge_keyed(spark, root, _posts(spark, [(2, ts(2), 2)]))
    assert sorted(r.tweet_id for r in merged.collect()) == [1, 2]
    assert versioned.current_path(spark, root).endswith("v=00000003")


def _split_files(spark, base, rows, n_files, folder_name="tweets"):
    """Write ``rows`` as ``n_files`` Parquet files in one flat folder (by tweet_id modulo n)."""
    import shutil

    schema = "tweet_id bigint, user_id bigint, text string, label string, created_at timestamp, ingested_at timestamp"
    df = spark.createDataFrame(rows, schema)
    folder = f"{base}/{folder_name}"
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        tmp = f"{base}/_part{i}"
        df.where(F.col("tweet_id") % n_files == i).coalesce(1).write.mode("overwrite").parquet(tmp)
        name = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        shutil.copy(os.path.join(tmp, name), os.path.join(folder, f"part-{i}.parquet"))
    return folder


STREAM_ROWS = [
    # tweet_id, user, text, label, created, ingested -- later re-collections arrive in other files
    (1, 10, "a", "1", ts(1), ts(1)), (1, 10, "a", "1", ts(1), ts(9)), (1, 10, "a", "1", ts(1), ts(9)),
    (2, 11, "b", " 0", ts(2), ts(2)), (2, 11, "b", "0", ts(2), ts(5)),
    (3, 12, None, "junk", ts(3), ts(20)), (4, 12, "d", None, None, ts(4)),
    (5, 13, "e", "1", ts(4), ts(4)), (6, 13, "f", "0", ts(4), ts(4)), (7, 14, "g", "1", ts(5), ts(5)),
]


def test_stream_upsert_survives_restart(spark):
    base = fresh("stream-")
    staged = _split_files(spark, base, STREAM_ROWS, 3, "staged")
    folder = base + "/arrivals"
    os.makedirs(folder)
    import shutil

    # files arrive one at a time; the stream is stopped and restarted after each
    for i in range(3):
        shutil.copy(f"{staged}/part-{i}.parquet", f"{folder}/part-{i}.parquet")
        table = jobs.run_upsert(spark, folder, base + "/table", base + "/ckpt")
    got = {r.tweet_id: r.ingested_at.replace(tzinfo=UTC) for r in table.collect()}  # session time zone is UTC
    assert got == {1: ts(9), 2: ts(5), 3: ts(20), 4: ts(4), 5: ts(4), 6: ts(4), 7: ts(5)}
    again = jobs.run_upsert(spark, folder, base + "/table", base + "/ckpt")
    assert sorted(again.collect()) == sorted(table.collect())


def test_stream_daily_counts_do_not_depend_on_batches(spark):
    base = fresh("stream-")
    folder = _split_files(spark, base, STREAM_ROWS, 3)
    one = jobs.run_daily_class_counts(spark, folder, base + "/w1", base + "/c1")
    many = jobs.run_daily_class_counts(spark, folder, base + "/w2", base + "/c2", max_files_per_trigger=1)
    assert sorted(one.collect()) == sorted(many.collect())
    rows = {(r.day.day, r["class"]): (r.posts, r.late_posts) for r in one.collect()}
    # post 1's first row is its earliest collection; post 3 arrives 17 days late; post 4 has no creation time
    assert rows == {(1, 1): (1, 0), (2, 0): (1, 0), (3, None): (1, 1), (4, 1): (1, 0), (4, 0): (1, 0),
                    (5, 1): (1, 0)}


def test_keyed_sampling_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "tweet_id")
    a = sampling.sample_fraction(df.repartition(3), "tweet_id", 0.3)
    b = sampling.sample_fraction(df.repartition(11), "tweet_id", 0.3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    sides = df.select("tweet_id", sampling.split_side("tweet_id").alias("s"))
    counts = {r.s: r["count"] for r in sides.groupBy("s").count().collect()}
    assert sum(counts.values()) == 2000 and 0.65 < counts["train"] / 2000 < 0.75


def test_balance_keeps_every_minority_row(spark):
    rows = [(i, 1 if i % 5 == 0 else (0 if i % 7 else None)) for i in range(3000)]
    df = spark.createDataFrame(rows, "tweet_id bigint, class int")
    out = sampling.balance_classes(df, "tweet_id", "class")
    minority = out.where("class = 1")
    assert minority.count() == sum(1 for _, c in rows if c == 1)
    assert minority.select("copy").distinct().collect()[0][0] == 1
    with pytest.raises(ValueError):
        sampling.balance_classes(df.where("class = 0"), "tweet_id", "class")


def test_stream_scoring_scores_each_post_once_across_restarts(spark):
    import shutil

    base = fresh("stream-")
    staged = _split_files(spark, base, STREAM_ROWS, 3, "staged")
    folder = base + "/arrivals"
    os.makedirs(folder)

    def model(df):
        return df.withColumns({"probability": F.length("text").cast("double"), "prediction": F.lit(1)})

    for i in range(3):
        shutil.copy(f"{staged}/part-{i}.parquet", f"{folder}/part-{i}.parquet")
        out = jobs.run_scoring(spark, folder, model, base + "/scores", base + "/ckpt")
    ids = [r.tweet_id for r in out.collect()]
    assert sorted(ids) == [1, 2, 4, 5, 6, 7]  # post 3 has no text


def test_merge_rewrites_only_touched_blocks(spark):
    root = fresh("table-") + "/t"
    versioned.write_version(spark, root, _posts(spark, [(1, ts(1), 1), (15, ts(1), 1), (25, ts(1), 1)]),
                            size=10)
    before = versioned.manifest(spark, root)
    merged = versioned.merge_keyed(spark, root, _posts(spark, [(16, ts(2), 2), (15, ts(3), 3)]), size=10)
    after = versioned.manifest(spark, root)
    assert sorted(before) == [0, 1, 2] and after[0] == before[0] and after[2] == before[2]
    assert after[1] != before[1]
    assert sorted((r.tweet_id, r.n) for r in merged.collect()) == [(1, 1), (15, 3), (16, 2), (25, 1)]


def test_daily_counts_with_small_blocks_match_one_pass(spark):
    base = fresh("stream-")
    folder = _split_files(spark, base, STREAM_ROWS, 3)
    whole = jobs.run_daily_class_counts(spark, folder, base + "/w1", base + "/c1")
    blocked = jobs.run_daily_class_counts(spark, folder, base + "/w2", base + "/c2", max_files_per_trigger=1,
                                          block_size=2)  # many blocks, each batch touching a few
    assert sorted(whole.collect()) == sorted(blocked.collect())


def test_balance_rates(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(4000)]
    df = spark.createDataFrame(rows, "tweet_id bigint, class int")
    equal = sampling.balance_classes(df, "tweet_id", "class", rate="equal", replace=False)
    n = {r["class"]: r["count"] for r in equal.groupBy("class").count().collect()}
    assert n[1] == 1000 and 850 < n[0] < 1150
    fixed = sampling.balance_classes(df, "tweet_id", "class", rate=0.5)
    assert fixed.where("class = 0").count() > 1300


def test_one_new_row_leaves_most_blocks_in_place(spark):
    root = fresh("table-") + "/t"
    versioned.write_version(spark, root, _posts(spark, [(i * 1000, ts(1), 1) for i in range(200)]))
    before = versioned.manifest(spark, root)
    versioned.merge_keyed(spark, root, _posts(spark, [(5, ts(2), 2)]))
    after = versioned.manifest(spark, root)
    assert len(before) >= 25 and sum(after[b] != p for b, p in before.items()) == 1


def test_scores_come_from_the_first_collected_text(spark):
    base = fresh("stream-")
    rows = [(1, 10, "later", "1", ts(1), ts(9)), (1, 10, None, "1", ts(1), ts(1)), (1, 10, "one", "1", ts(1), ts(2)),
            (2, 10, "b", "1", ts(1), ts(3))]
    folder = base + "/arrivals"
    os.makedirs(folder)
    import shutil

    for i, row in enumerate(rows):  # the later collection arrives first
        shutil.copytree(_split_files(spark, base, [row], 1, f"staged{i}"), folder, dirs_exist_ok=True,
                        copy_function=lambda a, b, i=i: shutil.copy(a, b.replace("part-0", f"file-{i}")))
        out = jobs.run_scoring(spark, folder, lambda df: df.withColumns(
            {"probability": F.length("text").cast("double"), "prediction": F.lit(1)}), base + "/scores", base + "/ckpt")
    assert {r.tweet_id: r.probability for r in out.collect()} == {1: 3.0, 2: 1.0}


def test_burst_alerts_are_raised_once(spark):
    import glob
    import shutil

    base = fresh("stream-")
    first = ts(1)
    rows = [(i, 7, i, first.replace(second=i)) for i in range(8)] + [(20, 8, 1, first), (21, None, 2, first), (22, 7, 3, None)]
    df = spark.createDataFrame(rows + rows[:3], "retweet_id bigint, source_id bigint, user_id bigint, retweeted_at timestamp")
    os.makedirs(base + "/arrivals")
    for i in range(3):  # restarted for every file; account 5 completes the burst, later ones do not repeat it
        df.where(F.col("retweet_id") % 3 == i).coalesce(1).write.parquet(f"{base}/staged{i}")
        shutil.copy(glob.glob(f"{base}/staged{i}/*.parquet")[0], f"{base}/arrivals/{i}.parquet")
        out = jobs.run_retweet_bursts(spark, base + "/arrivals", base + "/w", base + "/c")
    assert [(r.source_id, r.accounts, r.retweets) for r in out.collect()] == [(7, 8, 8)]
    assert [(r.source_id, r.accounts) for r in spark.read.parquet(base + "/w/alerts").collect()] == [(7, 6)]


def test_sessions_join_over_late_posts_and_restarts(spark):
    import shutil

    def at(minute):
        return ts(1) + datetime.timedelta(minutes=minute)

    base = fresh("stream-")
    # Post 2 joins posts 0 and 4 into one session, but arrives in the last file; post 7 comes 31 minutes after post 4.
    minutes = {0: 0, 1: 200, 2: 30, 3: 215, 4: 60, 7: 91, 5: 215}
    rows = [(i, 10, "a", "1", at(m), ts(3)) for i, m in minutes.items()] + [(6, 11, "b", "1", at(5), ts(3)), (8, 11, "no time", "1", None, ts(3))]
    rows += [(4, 10, "a", "1", at(500), ts(9))]  # a later collection doesn't move the post
    staged = _split_files(spark, base, rows, 3, "staged")
    os.makedirs(base + "/arrivals")
    for i in (0, 1, 2):
        shutil.copy(f"{staged}/part-{i}.parquet", f"{base}/arrivals/part-{i}.parquet")
        out = jobs.run_posting_sessions(spark, base + "/arrivals", base + "/w", base + "/c", block_size=2)
    want = {(10, at(0), at(60), 3), (10, at(91), at(91), 1), (10, at(200), at(215), 3), (11, at(5), at(5), 1)}
    assert {(r.user_id, r.session_start.replace(tzinfo=UTC), r.session_end.replace(tzinfo=UTC), r.posts) for r in out.collect()} == want
    once = jobs.run_posting_sessions(spark, staged, base + "/w1", base + "/c1")
    assert sorted(once.collect()) == sorted(out.collect())
