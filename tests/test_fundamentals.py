"""Statement extraction and the combined load, checked against reference SQL."""

from __future__ import annotations

import pytest

from marketframe.plans import fundamentals as FP
from oracle import assert_same_rows

CASES = [
    (FP.read_statement_range, FP.READ_STATEMENT_RANGE_SQL),
    (FP.build_fundamentals, FP.BUILD_FUNDAMENTALS_SQL),
    (FP.fundamentals_rejects, FP.FUNDAMENTALS_REJECTS_SQL),
    (FP.fundamentals_long, FP.FUNDAMENTALS_LONG_SQL),
    (FP.gate_prices, FP.GATE_PRICES_SQL),
    (FP.gate_fundamentals, FP.GATE_FUNDAMENTALS_SQL),
    (FP.load_snapshot_all, FP.LOAD_SNAPSHOT_ALL_SQL),
    (FP.screen_with_fundamentals, FP.SCREEN_WITH_FUNDAMENTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
