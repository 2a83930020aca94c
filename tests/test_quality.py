"""Checks on deliveries, on small invented records."""

import datetime as dt

from builders import T0, events_df
from matchlake.operators import quality


def test_late_batches_count_records_that_were_missing_before(spark):
    late, later = T0 + dt.timedelta(hours=25), T0 + dt.timedelta(hours=30)
    rows = [("m", seq, "round_start", 1, {}, T0) for seq in range(100)]
    rows += [("m", seq, "round_start", 1, {}, late) for seq in (3, 63, 64, 127, 128, 5000)]
    rows += [("m", 5000, "round_start", 1, {}, later), ("m", 5000, "round_start", 1, {}, later), ("on time", 1, "round_start", 1, {}, late)]
    found = quality.late_batches(events_df(spark, rows))
    assert [(r.demo_name, r.late_rows, r.late_seqs) for r in found.collect()] == [("m", 8, 3)]
    # Neighbouring records are counted together, so that tasks don't hold an entry for each.
    keys = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert keys and not any("seq#" in line.split("],")[0] for line in keys)
