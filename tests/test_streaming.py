"""A stream restarted on its checkpoint, with a repeated row arriving later,
ends equal to the batch job."""

import tempfile

from claimlens.operators.features import drug_features
from claimlens.sources import Warehouse
from claimlens.streaming import jobs
from tests.compare import diff_rows, spark_rows
from tests.hand_tables import write_hand_tables


def test_code_event_stream_appends_each_segment_once(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hand = write_hand_tables(spark, f"{scratch}/tables")
    wh = Warehouse(spark, hand)
    raw = wh.raw("inpatient_claims")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for name in ("a", "b"):  # the same rows land twice
        raw.coalesce(1).write.parquet(f"{landing}/arrival={name}")
        jobs.append_code_events(spark, landing, out, ckpt)
    from claimlens.operators.claims import code_events

    expected = code_events(wh.inpatient)
    got = spark.read.parquet(out)
    assert diff_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected)) == ""
