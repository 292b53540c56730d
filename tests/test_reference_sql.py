"""Each job with reference SQL returns exactly the rows the SQL returns."""

import importlib
import os

import pytest

from tests.compare import diff
from tidemart.plans.reference_sql import ORACLE_SQL

MODULES = ["changes", "trade", "traffic", "traffic_logs", "reviews"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"tidemart.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    df = job(name)(spark, root)
    cols, n_exp, n_got, missing, extra = diff(df, root, ORACLE_SQL[name])
    assert not missing and not extra, f"{name}: expected {n_exp} rows, got {n_got}\nmissing {missing}\nextra {extra}"
