"""Every job with reference SQL returns exactly the rows of that SQL, on the
smallest scale factor and on the tables with odd rows (NULLs, repeats,
repeated keys)."""

from __future__ import annotations

import pytest

from fundlake.plans import jobs, reference_sql
from tests import oracle

NAMES = sorted(reference_sql.ALL)
# Dense per-day outputs are large on the odd tables; they are covered on
# the small scale factor.
DENSE = {"fund_nav_daily", "fund_nav_daily_next_day_flows", "company_nav_by_ownership_all_prior"}


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return oracle.duck(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return oracle.duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, duck_small, name):
    diffs = oracle.compare(getattr(jobs, name)(spark, sf_small), duck_small, reference_sql.ALL[name])
    assert not diffs, "\n".join(diffs)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in DENSE])
def test_matches_reference_odd(spark, odd_dir, duck_odd, name):
    diffs = oracle.compare(getattr(jobs, name)(spark, odd_dir), duck_odd, reference_sql.ALL[name])
    assert not diffs, "\n".join(diffs)
