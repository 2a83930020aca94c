"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from compare import duck, rows_of, sql_rows
from builders import data_dir
from matchlake.plans import catalog
from matchlake.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, name, sf):
    root = data_dir(sf)
    df = catalog.JOBS[name](spark, root)
    expected = sql_rows(duck(root), reference_sql(name), df.columns)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
