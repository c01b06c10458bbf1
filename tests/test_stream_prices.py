"""Upserting price files batch by batch into the bucketed current table."""

from __future__ import annotations

from marketframe.operators import prices as P
from marketframe.plans import history as H
from marketframe.plans.prices import price_lines
from oracle import assert_same_rows


def test_incremental_merge_equals_full_merge(spark, data_root, scratch_dir):
    from marketframe.sources import current_prices as CP
    data_dir = f"{data_root}/odd"
    lines = price_lines(spark, data_dir)
    snaps = P.snapshots(lines)
    root = f"{scratch_dir}/current"
    older = lines.where(lines.file_path < f"data_{snaps[2]}/")
    assert CP.merge_new_files(spark, older, root) > 0
    assert CP.merge_new_files(spark, lines, root) > 0
    assert CP.merge_new_files(spark, lines, root) == 0
    assert_same_rows(CP.current_history(spark, f"{root}/table"), data_dir, H.MERGE_PRICE_SNAPSHOTS_SQL)
