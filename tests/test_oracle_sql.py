"""Every query with DuckDB SQL gives the same rows as that SQL, on two data folders."""

from __future__ import annotations

import pytest

from caremetrics import jobs
from caremetrics.plans.sql import oracle_queries
from tests.conftest import assert_same_rows, duck

ORACLES = oracle_queries()

# Spark type names and the DuckDB types the SQL must produce for them.
DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
              "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def _duck_type(spark_type: str) -> str | None:
    if spark_type.startswith("decimal"):
        return spark_type.upper()
    return DUCK_TYPES.get(spark_type)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    data_dir = str(data_root() / folder)
    df = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    duck_types = [str(t) for t in con.sql(ORACLES[name]).types]
    for (column, spark_type), duck_type in zip(df.dtypes, duck_types):
        expected = _duck_type(spark_type)
        if expected is not None:
            assert expected == duck_type, f"{column}: {spark_type} vs {duck_type}"
    assert_same_rows(df, con, ORACLES[name])
