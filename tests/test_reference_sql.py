"""Every job with reference SQL returns what its SQL says, on the regular and on the odd tables."""

import pytest

from loadwright.plans import audit, calendar, changes, discovery, ledger, reference_sql, registry
from tests.compare import assert_same

MODULES = [calendar, ledger, audit, discovery, registry, changes]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = [n for n in reference_sql.available() if not n.startswith("_") and any(callable(getattr(m, n, None)) for m in MODULES)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, name):
    assert_same(job(name)(spark, odd), odd, reference_sql.load(name))
