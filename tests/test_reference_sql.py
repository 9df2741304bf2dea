"""Every job with reference SQL matches it on the scaled and the odd tables."""

import pytest

from slotwise.plans import reference_sql, reference_sql_names
from tests.compare import assert_same
from tests.jobs import job

NAMES = [n for n in reference_sql_names()]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = job(name)(spark, root)
    assert_same(df, root, reference_sql(name))
