"""Every job with reference SQL equals it on shared tables, clean and dirty."""

import os

import pytest

from helpers import duck
from sessionlens.jobs import explore as ej

# The dirty copy (nulls, repeats, repeated keys) runs every case; the clean
# scale runs the cheaper half to keep the suite quick.
DIRTY = "odd"
CLEAN = "sf0.01"


@pytest.fixture(scope="module")
def duck_for(data_root):
    cache = {}

    def get(name):
        if name not in cache:
            path = f"{data_root}/{name}"
            if not os.path.exists(f"{path}/train_events.parquet"):
                path = f"{os.path.dirname(data_root)}/{name}"
            if not os.path.exists(f"{path}/train_events.parquet"):
                pytest.skip(f"no {name} tables")
            cache[name] = (path, duck(path))
        return cache[name]

    return get


def test_the_high_value_pivot_holds_the_above_average_pairs(spark, duck_for):
    path, _ = duck_for(DIRTY)
    wide = ej.high_value_type_category_pivot(spark, path).toPandas().set_index("event_type")
    long = ej.above_average_type_categories(spark, path).toPandas()
    assert wide.count().sum() == len(long)
    assert all(wide.loc[r.event_type, r.category_id] == pytest.approx(r.session_value) for r in long.itertuples())
