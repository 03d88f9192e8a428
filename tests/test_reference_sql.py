"""Every report with a reference SQL constant equals that SQL on DuckDB."""

import pytest

from botsift.plans import behaviour, files, hashtags, posts, profiles, retweets, scores, text, textmodels
from botsift.streaming import jobs
from compare import assert_same_bag, duck

MODULES = [behaviour, posts, text, hashtags, profiles, retweets, scores, textmodels, files, jobs]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
)
MODS = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("module,query", CASES)
def test_matches_reference_sql(spark, dataset, module, query):
    base, con = dataset
    m = MODS[module]
    got = getattr(m, query)(spark, base).collect()
    want = con.sql(getattr(m, query.upper() + "_SQL")).fetchall()
    assert_same_bag(got, want, f"{query} on {base}")
