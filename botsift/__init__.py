"""botsift: Spark-native tools for telling automated (bot) accounts from genuine ones.

The library works on tables of collected social posts (``tweets``), account
profiles (``users``), stored model scores (``tweet_scores``) and stop-word
lists (``stop_words``).  Every function takes and returns Spark DataFrames or
Columns, so the same code runs on a laptop and on a cluster; nothing is
collected to the driver except model-sized state (vocabularies, coefficients,
a handful of bucket boundaries) whose size is bounded by a parameter.

Layout:

* ``functions``  column expressions (labels, text cleaning, tokenizers,
  keyed randomness, profile attributes)
* ``operators``  DataFrame-to-DataFrame steps (deduplication, sampling,
  vocabularies, evaluation, aggregates, models)
* ``sources``    table access and CSV readers/writers
* ``plans``      reports and jobs that read the tables by location
* ``streaming``  Structured Streaming versions of upsert, counts and scoring
"""

__version__ = "0.1.0"
