"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from forkcast.plans import demand, export, markets, profiling, quality, reports, serving, streams
from forkcast.reference_sql import names, reference_sql

from .oracle import assert_matches

MODULES = (demand, markets, profiling, reports, serving, quality, export, streams)


def job_of(name: str):
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job_of(name)(spark, data_dir), reference_sql(name), data_dir)
