"""Each query with a plain-SQL statement must return the same rows as DuckDB on the same tables."""

import pytest

from ledgerline import queries
from ledgerline.oracles import oracle_queries

from .compare import compare
from .conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(queries, name)(spark, folder)
    missing, extra = compare(df, folder, ORACLES[name])
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
