"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest
from pyspark.sql import types as T

from compare import diff_rows, duckdb_rows
from ledgerline import jobs, reference_sql

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    floats = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, (T.DoubleType, T.DecimalType))}
    ref = duckdb_rows(folder, reference_sql.all_queries()[name], df.columns)
    assert diff_rows([tuple(r) for r in df.collect()], ref, floats) is None
