"""Every report that is also written in SQL gives the same rows as DuckDB running that SQL."""

import pytest

from stratalog.plans import bronze_reports, reconcile, replies, silver_reports
from tests.conftest import canon, data_dir, duck

MODULES = (silver_reports, bronze_reports, reconcile, replies)


def report_pairs():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.split('.')[-1]}.{fn.__name__}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", list(report_pairs()))
def test_report_matches_sql(spark, fn, sql, scale):
    folder = data_dir(scale)
    got = [tuple(r) for r in fn(spark, folder).collect()]
    want = duck(folder).execute(sql).fetchall()
    assert canon(got) == canon(want)
