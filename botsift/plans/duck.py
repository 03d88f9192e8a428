"""SQL fragments for the DuckDB reference queries used to test the plans.

The reference queries restate each report in plain SQL over the same tables
(views named ``tweets``, ``users``, ``tweet_scores``, ``stop_words``).  Spark
lower-cases with Java's full Unicode rules ('İ' becomes 'i' plus a combining
dot, a final capital sigma becomes 'ς'); DuckDB uses simple case mapping, so
``lower_full`` adds those two rules.
"""

SEP = r"[ \t\n\r\f\x0B]"


def lower_full(x: str) -> str:
    return (r"regexp_replace(lower(replace(" + x + r", 'İ', 'i̇')), '(\pL)σ(\PL|$)', '\1ς\2', 'g')")


def trim_space(x: str) -> str:
    return f"regexp_replace({x}, '^{SEP}+|{SEP}+$', '', 'g')"


def class_of(x: str = "label") -> str:
    return f"(CASE {trim_space(x)} WHEN '0' THEN 0 WHEN '1' THEN 1 END)"


def tokens_ws(x: str = "text") -> str:
    return f"list_filter(regexp_split_to_array({lower_full(x)}, '{SEP}+'), lambda t: t <> '')"


def word_count(x: str = "text") -> str:
    return r"len(regexp_extract_all(" + x + r", '[^\t\n\x0B\f\r\x{85}\pZ]+'))"


def char_count(x: str, ch: str) -> str:
    return f"(length({x}) - length(replace({x}, '{ch}', '')))"


def keyed_u(key: str, tag: str, seed: int = 100) -> str:
    return f"(('0x' || substr(md5('{seed}:{tag}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


LATEST = ("(SELECT * FROM tweets QUALIFY row_number() OVER "
          "(PARTITION BY tweet_id ORDER BY ingested_at DESC) = 1)")

STOP = "(SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL)"


def strip_artifacts(x: str) -> str:
    out = x
    for a in ("_„Ž", "_„ñ", "_ã_", "_„", "Ã±", "ñ", "ð"):
        out = f"replace({out}, '{a}', '')"
    return out


def strip_punct(x: str) -> str:
    return "translate(" + x + ", '!\"$%&()*+,-./:;<=>?[\\]^_`{|}~', '')"


def clean(x: str) -> str:
    return lower_full(strip_punct(strip_artifacts(x)))


def content_terms(extra: str = "") -> str:
    """(tweet_id, [extra,] term) rows of non-stop white-space tokens of the latest posts."""
    cols = f", {extra}" if extra else ""
    return (f"(SELECT tweet_id{cols}, term FROM (SELECT tweet_id{cols}, unnest({tokens_ws()}) AS term "
            f"FROM {LATEST} p WHERE text IS NOT NULL) WHERE term NOT IN (SELECT word FROM {STOP}))")
