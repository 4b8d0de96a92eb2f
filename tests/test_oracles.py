"""Every query with a plain-SQL statement of its result agrees with DuckDB on the same tables.

``odd`` is a copy of the tables with extra nulls, repeated rows and repeated keys.
"""

import pytest

from comparing import canon, data_dir, duck
from oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    path = data_dir(folder)
    got = canon(run(spark, path).collect())
    expected = canon(duck(path).execute(sql).fetchall())
    assert got == expected
