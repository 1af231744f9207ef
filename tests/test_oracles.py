"""Every report with reference SQL returns the same bag of rows as DuckDB does on the
same tables: the small scale and the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from oracle_support import LIBRARY, all_oracles, compare

SQL = all_oracles()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    problems = compare(LIBRARY[name](spark, source), source, SQL[name])
    assert not problems, "\n".join(problems)
