"""Reports and jobs over the tables found under a base location.

Every public function here takes ``(spark, base, ...)`` where ``base`` is
the folder holding ``tweets.parquet``, ``users.parquet``,
``tweet_scores.parquet`` and ``stop_words.parquet``, and returns a DataFrame.
"""
