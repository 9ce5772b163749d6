"""Every query with reference SQL returns exactly the SQL's rows, on the sf0.01 tables and on
the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from ledgerloom.plans import queries
from ledgerloom.plans.reference_sql import REFERENCE_SQL
from tests.helpers import diff, duck_rows, rows_of

# Query name -> library function of (spark, folder).
QUERY_FUNCTIONS = {name: getattr(queries, name) for name in REFERENCE_SQL}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = QUERY_FUNCTIONS[name](spark, folder)
    cols, expected = duck_rows(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert got == expected, diff(got, expected)
