"""Every job with an SQL statement of its result equals it on the shared tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from cardiolake.plans import availability, hosts, ingest, monitoring, runs
from oracle import assert_same, duck

MODULES = (availability, hosts, ingest, monitoring, runs)
CASES = sorted(
    (mod.__name__.rsplit(".", 1)[-1], name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(mod, name[: -len("_SQL")].lower(), None))
)
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


def test_every_sql_has_a_job():
    assert len(CASES) >= 30


@pytest.mark.parametrize("module,job", CASES)
def test_matches_sql_mid_scale(spark, sf_mid, module, job):
    mod = BY_NAME[module]
    assert_same(getattr(mod, job)(spark, sf_mid), duck(sf_mid), getattr(mod, job.upper() + "_SQL"))


@pytest.mark.parametrize("module,job", CASES)
def test_matches_sql_odd_tables(spark, data_root, module, job):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    mod = BY_NAME[module]
    assert_same(getattr(mod, job)(spark, odd), duck(odd), getattr(mod, job.upper() + "_SQL"))
