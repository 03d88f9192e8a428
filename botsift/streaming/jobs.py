"""Streaming upsert, daily class counts, posting sessions and scoring of collected posts; alerts on retweets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.labels import post_class
from botsift.functions.profiles import date_utc
from botsift.operators.dedup import first_rows
from botsift.sources import versioned
from botsift.sources.tables import kept, shared_dir, table_path


def post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The post table at ``source`` (a folder of Parquet files, or one file) as a stream.

    A single file is streamed from its folder, filtered to its name.
    """
    schema = spark.read.parquet(source).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return r.parquet(source)
    return r.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .queryName(f"{name}_{uuid.uuid4().hex[:8]}").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")


def run_upsert(spark: SparkSession, source: str, table_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per tweet_id, the newest collected row seen so far; returns the table."""
    stream = post_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versioned.merge_keyed(batch.sparkSession, table_root, batch, "tweet_id", "ingested_at", newest=True)

    _run(stream, merge, checkpoint, "tweet_upsert")
    return versioned.read_current(spark, table_root, stream.schema)


FIRST_COLUMNS = ["tweet_id", "created_at", "ingested_at", "label"]


def daily_class_counts(first_rows: DataFrame, late_after_days: int = 2, group_by: list[str] | None = None) -> DataFrame:
    """Posts per UTC day of writing and class, and how many arrived late."""
    f = first_rows.where(F.col("created_at").isNotNull())
    late = F.col("ingested_at") > F.col("created_at") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return f.groupBy(*(group_by or []), date_utc("created_at").alias("day"), post_class("label").alias("class")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late_posts"))


def run_daily_class_counts(spark: SparkSession, source: str, work: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, block_size: int | None = None) -> DataFrame:
    """Running distinct posts per day and class, each post counted by its first row.

    The first row of every post (least ``ingested_at``) is kept in a table laid
    out by tweet_id block.  After each micro-batch only the blocks it touched
    are read and recounted: partial counts per (block, day, class) are replaced
    for those blocks, and the result sums the partial counts over blocks.
    """
    stream = post_stream(spark, source, max_files_per_trigger).select(*FIRST_COLUMNS)
    merge = _partials_of_first_rows(work, "partial_counts", block_size, lambda f: daily_class_counts(f, group_by=["block"]))
    _run(stream, merge, checkpoint, "daily_class_counts")
    partial = versioned.read_current(spark, f"{work}/partial_counts")
    if partial is None:
        return spark.createDataFrame([], "day date, class int, posts bigint, late_posts bigint")
    return partial.groupBy("day", "class").agg(F.sum("posts").cast("bigint").alias("posts"),
                                               F.sum("late_posts").cast("bigint").alias("late_posts"))


def _partials_of_first_rows(work: str, name: str, block_size: int | None, partials):
    """Batch handler: keeps each post's first row in ``work/first_rows``, laid out by tweet_id block, and
    in ``work/<name>`` what ``partials`` makes of the rows of each block, which have their number in ``block``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # The source is read once per batch, however often the merge needs its rows.
        rows = kept(first_rows(batch))
        if rows.isEmpty():
            return
        blocks, size = versioned.merge_blocks(s, f"{work}/first_rows", rows, newest=False, size=block_size)
        fresh = s.read.schema(rows.schema).parquet(*blocks.values()).withColumn("block", versioned.block_of("tweet_id", size))
        versioned.replace_blocks(s, f"{work}/{name}", partials(fresh), list(blocks), "block")

    return merge


def posting_sessions(spans: DataFrame, pause_minutes: int = 30, group_by: list[str] | None = None) -> DataFrame:
    """Join ``spans`` (``user_id``, ``session_start``, ``session_end``, ``posts``) into sessions.

    Spans of an account that overlap, or follow each other by at most
    ``pause_minutes``, are one session.  Joining parts of the spans first (per
    ``group_by``) and the outcome later gives the same sessions.
    """
    groups = ["user_id", *(group_by or [])]
    order = Window.partitionBy(*groups).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("session_start") > before + F.expr(f"INTERVAL {pause_minutes} MINUTES"))
    numbered = spans.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(order))
    return numbered.groupBy(*groups, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("posts").alias("posts")).drop("session")


def run_posting_sessions(spark: SparkSession, source: str, work: str, checkpoint: str, pause_minutes: int = 30,
                         max_files_per_trigger: int | None = None, block_size: int | None = None) -> DataFrame:
    """How long each account writes without a pause, kept up to date while posts arrive.

    Each post counts by its first row (least ``ingested_at``).  Posts are kept
    by tweet_id block, and a micro-batch rejoins the posts of the blocks that
    it touched into spans, so a late post lengthens or joins sessions, and a
    busy account's posts are never all read at once.  Sessions are the spans
    of all blocks, joined again.
    """
    stream = post_stream(spark, source, max_files_per_trigger).select("tweet_id", "user_id", "created_at", "ingested_at")

    def spans(rows: DataFrame) -> DataFrame:
        single = rows.where("created_at IS NOT NULL").select(
            "block", "user_id", F.col("created_at").alias("session_start"), F.col("created_at").alias("session_end"),
            F.lit(1).cast("bigint").alias("posts"))
        return posting_sessions(single, pause_minutes, ["block"])

    _run(stream, _partials_of_first_rows(work, "spans", block_size, spans), checkpoint, "posting_sessions")
    stored = versioned.read_current(spark, f"{work}/spans")
    if stored is None:
        return spark.createDataFrame([], "user_id bigint, session_start timestamp, session_end timestamp, posts bigint")
    return posting_sessions(stored.drop("block"), pause_minutes)


def run_scoring(spark: SparkSession, source: str, model, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one score per post with a text: that of its first collected row seen so far.

    ``model`` adds ``probability`` and ``prediction`` to rows with a ``text``.
    Scores are merged into a table keyed by post, where the least
    ``ingested_at`` wins, so neither the order of arrival nor a replayed batch
    changes the result.
    """
    stream = post_stream(spark, source, max_files_per_trigger).where(F.col("text").isNotNull()).select(
        "tweet_id", "ingested_at", "text")

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = kept(model(first_rows(batch)).select("tweet_id", "ingested_at", "probability", "prediction"))
        versioned.merge_keyed(batch.sparkSession, sink, scored, "tweet_id", "ingested_at", newest=False)

    _run(stream, score, checkpoint, "score_tweets")
    scores = versioned.read_current(spark, sink, "tweet_id bigint, probability double, prediction int")
    return spark.createDataFrame([], "tweet_id bigint, probability double, prediction int") if scores is None else scores


RETWEET_COLUMNS = ["retweet_id", "source_id", "user_id", "retweeted_at"]
BURST_DDL = "source_id bigint, minute timestamp, accounts bigint, retweets bigint, first_retweet timestamp"
_MINUTE = 60_000_000  # microseconds


def retweet_bursts(retweets: DataFrame, least_accounts: int = 5) -> DataFrame:
    """Sources that at least ``least_accounts`` accounts passed on within one UTC minute.

    ``retweets`` has one row per retweet, with a source and a time.
    """
    minute = F.timestamp_micros(F.floor(F.unix_micros("retweeted_at") / _MINUTE).cast("bigint") * _MINUTE)
    accounts = retweets.groupBy("source_id", minute.alias("minute"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("retweeted_at").alias("first"))
    return accounts.groupBy("source_id", "minute").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("retweets"), F.min("first").alias("first_retweet")
    ).where(F.col("accounts") >= least_accounts)


def run_retweet_bursts(spark: SparkSession, source: str, work: str, checkpoint: str, least_accounts: int = 5,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise an alert once for every source and minute with many accounts, while retweets arrive.

    Distinct retweets are kept in a table laid out by blocks of time, and a
    micro-batch reads and rewrites only the blocks it has rows of, however late
    they are.  Its new alerts go to ``work/alerts/block=<b>/batch_id=<n>``; a
    replayed batch writes the same ones again in the same place.  Returns all bursts with their final counts.
    """
    table, alerts = f"{work}/retweets", f"{work}/alerts"
    stream = post_stream(spark, source, max_files_per_trigger).select(*RETWEET_COLUMNS).where(
        "source_id IS NOT NULL AND retweeted_at IS NOT NULL")

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = kept(batch.dropDuplicates(["retweet_id"]).withColumn("minute_no", F.floor(F.unix_micros("retweeted_at") / _MINUTE)))
        if rows.isEmpty():
            return
        size = versioned.block_size(s, table) or versioned.fitting_block_size(rows, "minute_no")
        touched = versioned.touched_blocks(rows, "minute_no", size)
        stored = versioned.read_current(s, table, rows.schema, touched)
        merged = rows if stored is None else rows.unionByName(stored).dropDuplicates(["retweet_id"])
        versioned.replace_blocks(s, table, merged.withColumn("block", versioned.block_of("minute_no", size)), touched, "block", size)
        bursts = retweet_bursts(versioned.read_current(s, table, batch.schema, touched), least_accounts)
        alerted = {f"block={b}" for b in touched}.intersection(versioned.folders(s, alerts))
        known = [f"{alerts}/{b}/{name}" for b in sorted(alerted) for name in versioned.folders(s, f"{alerts}/{b}") if int(name.split("=")[1]) < batch_id]
        if known:
            bursts = bursts.join(s.read.schema(BURST_DDL).parquet(*known).select("source_id", "minute"), ["source_id", "minute"], "left_anti")
        block = F.floor(F.unix_micros("minute") / _MINUTE / size).cast("bigint")
        (bursts.withColumns({"block": block, "batch_id": F.lit(batch_id)}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(alerts))

    _run(stream, merge, checkpoint, "retweet_bursts")
    rows = versioned.read_current(spark, table, stream.schema)
    return spark.createDataFrame([], BURST_DDL) if rows is None else retweet_bursts(rows, least_accounts)


# Jobs over a table folder ---------------------------------------------------------

def _work(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/botsift/{job}/{uuid.uuid4().hex}"


def stream_tweet_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of every post, maintained from the post table read as a stream."""
    work = _work(spark, "stream_tweet_upsert")
    return run_upsert(spark, table_path(base, "tweets"), f"{work}/table", f"{work}/checkpoint")


def stream_daily_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts per day and class from the post stream, late arrivals apart."""
    work = _work(spark, "stream_daily_class_counts")
    return run_daily_class_counts(spark, table_path(base, "tweets"), work, f"{work}/checkpoint")


def stream_posting_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Posts that each account wrote without a pause of over 30 minutes, from the post stream."""
    work = _work(spark, "stream_posting_sessions")
    return run_posting_sessions(spark, table_path(base, "tweets"), work, f"{work}/checkpoint")


def stream_retweet_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Sources that at least five accounts passed on within one minute, from the retweet stream."""
    work = _work(spark, "stream_retweet_bursts")
    return run_retweet_bursts(spark, table_path(base, "retweets"), work, f"{work}/checkpoint")


def stream_score_tweets(spark: SparkSession, base: str, cutoff: str = "2015-07-01") -> DataFrame:
    """Fit the text model on posts collected before ``cutoff`` (a UTC date), then score the
    post stream, each post by its first collected row with a text."""
    from botsift.functions import text as tx
    from botsift.operators import textmodel as txm
    from botsift.plans.common import classed_posts, stop_list

    p = classed_posts(spark, base, "text", "ingested_at").where(
        (F.col("ingested_at") < F.lit(f"{cutoff}T00:00:00Z").cast("timestamp")) & F.col("class").isNotNull()
        & F.col("text").isNotNull()).withColumn("tokens", tx.tokens_whitespace("text"))
    vocab = txm.fit_vocabulary(p, ["tweet_id"], F.col("tokens"), stop_list(spark, base))
    fitted = txm.fit_logistic(p, vocab)

    def model(df: DataFrame) -> DataFrame:
        rows = df.withColumn("tokens", F.coalesce(tx.tokens_whitespace("text"), F.array().cast("array<string>")))
        return txm.score_logistic(fitted, rows)

    work = _work(spark, "stream_score_tweets")
    return run_scoring(spark, table_path(base, "tweets"), model, f"{work}/scores", f"{work}/checkpoint")


# Reference SQL (DuckDB) ---------------------------------------------------------

STREAM_TWEET_UPSERT_SQL = ("SELECT * FROM tweets QUALIFY row_number() OVER "
                           "(PARTITION BY tweet_id ORDER BY ingested_at DESC) = 1")

STREAM_DAILY_CLASS_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day,
       CASE regexp_replace(label, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') WHEN '0' THEN 0 WHEN '1' THEN 1 END
         AS class,
       count(*) AS posts, count(*) FILTER (WHERE ingested_at > created_at + INTERVAL 2 DAY) AS late_posts
FROM (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at) = 1)
WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_POSTING_SESSIONS_SQL = """
WITH p AS (SELECT user_id, created_at, created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE AS begins
           FROM (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at) = 1)
           WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
s AS (SELECT user_id, created_at, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER
             (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM s GROUP BY user_id, session
"""

STREAM_RETWEET_BURSTS_SQL = """
SELECT source_id, date_trunc('minute', retweeted_at) AS minute, count(DISTINCT user_id) AS accounts,
       count(DISTINCT retweet_id) AS retweets, min(retweeted_at) AS first_retweet
FROM retweets WHERE source_id IS NOT NULL AND retweeted_at IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5
"""
