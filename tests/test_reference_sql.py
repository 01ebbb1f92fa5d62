"""Every job that states its result in SQL matches that SQL on the sf0.01 tables."""

import pytest

from sanitas.plans import history, inspections, linking, operations, scoring

from .helpers import assert_same, duck

MODULES = [inspections, linking, history, scoring, operations]
PAIRS = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and isinstance(getattr(m, name), str) and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,job", PAIRS, ids=[f"{m.__name__.split('.')[-1]}.{j}" for m, j in PAIRS])
def test_job_matches_sql(spark, sf001, con, module, job):
    sql = getattr(module, f"{job.upper()}_SQL")
    expected = con.execute(sql).df()
    assert_same(getattr(module, job)(spark, sf001), expected)


def test_enough_pairs():
    assert len(PAIRS) >= 50
