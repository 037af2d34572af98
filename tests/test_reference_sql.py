"""Every job with reference SQL returns exactly what its SQL returns."""

from __future__ import annotations

import pytest

from ledgerflow.plans import queries, reference_sql
from tests.conftest import assert_same_rows, duck

CASES = sorted(reference_sql.by_query())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    job = getattr(queries, name)
    df = job(spark, source_dir)
    expected = duck(source_dir).execute(reference_sql.by_query()[name])
    assert df.columns == [d[0] for d in expected.description], name
    assert_same_rows(df.collect(), expected.fetchall(), name)
