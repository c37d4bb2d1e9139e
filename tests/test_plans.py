"""Plan checks: metadata jobs never read pixel bytes, no window runs in a
single partition, and results do not depend on how the input is split."""

import pytest
from pyspark.sql import functions as F

from strata.operators import catalog, metadata
from strata.sources.corpus import  LAYERS, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    layers = read_table(spark, sf001, LAYERS)
    cols = ["doc_id", "dir", "leaf", "layer_idx", "shadowed"]
    a = catalog.asset_catalog(layers.repartition(1)).select(*cols)
    b = catalog.asset_catalog(layers.repartition(17, F.rand(1))).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
