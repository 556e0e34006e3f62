"""The outbox keeps one row per outlet and date across reruns, and the weekly
report agrees with the queries it is built from."""

import datetime as dt
import os
import tempfile

from tests.compare import key, rows_of_spark
from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import kpis as kp
from tillbook.plans import weekly as wk
from tillbook.sources.tables import load_inputs, shared_dir


def test_reruns_replace_only_their_date(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    outbox = os.path.join(tempfile.mkdtemp(prefix="outbox-", dir=shared_dir(spark)), "outbox")
    first, second = dt.date(2025, 2, 17), dt.date(2025, 2, 24)
    wk.run_outbox(inputs, outbox, [first, second], DEFAULT_CONFIG)
    rows = wk.run_outbox(inputs, outbox, [second], DEFAULT_CONFIG)
    assert rows.count() == rows.select("outlet_id", "as_of").distinct().count()
    stored = spark.read.parquet(outbox)
    per_date = dict(stored.groupBy("as_of").count().collect())
    assert set(per_date) == {first, second}
    assert stored.count() == stored.select("outlet_id", "as_of").distinct().count()
    assert {r.parse_mode for r in stored.collect()} == {"HTML"}


def test_report_matches_kpis(spark, data_root):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    report = wk.weekly_report(inputs, DEFAULT_CONFIG)
    cols = kp.weekly_kpis(inputs, DEFAULT_CONFIG).columns
    assert sorted(rows_of_spark(report.select(*cols)), key=key) == \
        sorted(rows_of_spark(kp.weekly_kpis(inputs, DEFAULT_CONFIG)), key=key)
    for r in report.collect():
        assert [s.position for s in r.series] == sorted(s.position for s in r.series)
        assert r.caption.startswith("<b>НЕДЕЛЬНАЯ СВОДКА</b>\n\n")
