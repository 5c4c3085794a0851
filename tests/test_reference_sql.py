"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from kiln.plans import datasets, head, history, images, prepare, tensors, transfer
from kiln.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows

MODULES = (prepare, datasets, history, head, images, tensors, transfer)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, sf):
    tables = data_root / sf
    assert_same_rows(job(name)(spark, str(tables)), tables, reference_sql(name))


@pytest.mark.slow
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_at_larger_scale(spark, data_root, name):
    tables = data_root / "sf0.1"
    assert_same_rows(job(name)(spark, str(tables)), tables, reference_sql(name))
