"""Each job with reference SQL returns exactly what that SQL returns, as a multiset of rows."""

from __future__ import annotations

import pytest

from procurelake import jobs
from procurelake.plans import runs, upkeep
from procurelake.reference_sql import REFERENCE_SQL
from tests.conftest import as_multiset, duck_result

SCALES = ("sf0.001", "sf0.01", "odd")


def job(name):
    return next(getattr(module, name) for module in (jobs, runs, upkeep) if hasattr(module, name))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", SCALES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = data_dir / scale
    df = job(name)(spark, str(folder))
    columns, expected = duck_result(folder, REFERENCE_SQL[name])
    assert df.columns == columns
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
