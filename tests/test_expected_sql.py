"""Each deterministic job equals its expected SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import compare

from textlake.plans import queries as Q
from textlake.plans import stateful as S
from textlake.plans.expected_sql import EXPECTED_SQL


def job(name):
    return getattr(Q, name, None) or getattr(S, name)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, small, name):
    ok, msg = compare(job(name)(spark, small), small, EXPECTED_SQL[name])
    assert ok, msg
