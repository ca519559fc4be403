"""Streaming jobs reach the batch result, survive a stop between files and never double count."""

import itertools
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tillsight.plans import streams
from tillsight.streaming import jobs

CASES = {
    "daily_approved_sales": (jobs.run_daily_approved_sales, streams.STREAMING_DAILY_APPROVED_SALES_SQL),
    "merchant_running_totals": (
        jobs.run_merchant_running_totals,
        streams.STREAMING_MERCHANT_RUNNING_TOTALS_SQL,
    ),
    "monthly_gmv_tpv": (jobs.run_monthly_gmv_tpv, streams.STREAMING_MONTHLY_GMV_TPV_SQL),
    "chargeback_feed": (jobs.run_chargeback_feed, streams.STREAMING_CHARGEBACK_FEED_SQL),
    "transaction_dedup": (jobs.run_transaction_dedup, streams.STREAMING_TRANSACTION_DEDUP_SQL),
    "completed_line_revenue_daily": (
        jobs.run_completed_line_revenue_daily,
        streams.STREAMING_COMPLETED_LINE_REVENUE_DAILY_SQL,
    ),
}

VIEWS = ["transaction_splits", "merchant_orders", "order_lines"]


def _split_views(source: str, target: str, parts: int) -> list[list[str]]:
    """Write each view of ``source`` as ``parts`` files in its own folder under ``target``.

    Returns, per part index, the files to land in that step. Row order is kept, so rows that
    came late in the table still come late in the stream.
    """
    steps = [[] for _ in range(parts)]
    for view in VIEWS:
        table = pq.read_table(os.path.join(source, f"{view}.parquet"))
        folder = os.path.join(target, "staged", view)
        os.makedirs(folder)
        step = (table.num_rows + parts - 1) // parts
        for i in range(parts):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            steps[i].append((view, path))
    return steps


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_resumes_without_loss_or_double_count(spark, odd, name):
    run, sql = CASES[name]
    work = tempfile.mkdtemp(prefix="stream-test-")
    steps = _split_views(odd, work, 3)
    live = os.path.join(work, "live")
    for view in VIEWS:
        os.makedirs(os.path.join(live, f"{view}.parquet"))
    # Land the first part, run to the end of the available files, stop; then land the rest
    # and run again from the checkpoint.
    for view, path in steps[0]:
        shutil.copy(path, os.path.join(live, f"{view}.parquet", os.path.basename(path)))
    run(spark, live, max_files=1)
    for step in steps[1:]:
        for view, path in step:
            shutil.copy(path, os.path.join(live, f"{view}.parquet", os.path.basename(path)))
    result = run(spark, live, max_files=1)
    assert_matches_sql(result, odd, sql, name)
    again = run(spark, live, max_files=1)
    assert_matches_sql(again, odd, sql, name + " rerun")


def test_hourly_tpv_closes_hours_behind_the_watermark(spark, tiny):
    out = jobs.run_hourly_tpv_watermarked(spark, tiny)
    rows = out.collect()
    assert rows, "closed hours are emitted"
    assert all(r.hour_end > r.hour_start for r in rows)
    keys = [(r.merchant_id, r.hour_start) for r in rows]
    assert len(keys) == len(set(keys))


def _write_payments(path, rows):
    import datetime as dt
    from decimal import Decimal

    import pyarrow as pa

    schema = pa.schema(
        [
            ("transaction_id", pa.int64()),
            ("people_id_conciliation", pa.string()),
            ("created_at_gmt_minus_3", pa.timestamp("us")),
            ("seller_principal", pa.string()),
            ("status", pa.string()),
            ("amount", pa.decimal128(18, 2)),
            ("entry_mode", pa.string()),
            ("product_capture", pa.string()),
            ("product_name", pa.string()),
            ("customer_document", pa.string()),
        ]
    )
    cols = list(zip(*[
        (i, "M", dt.datetime.fromisoformat(t), "S", "Aprovada", Decimal(a), "chip", "Pix", None, None)
        for i, t, a in rows
    ]))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)


def test_hourly_tpv_drops_rows_later_than_the_allowance(spark):
    # Made-up payments of one merchant; the second file brings a row for an hour already closed.
    work = tempfile.mkdtemp(prefix="hourly-")
    live = os.path.join(work, "transaction_splits.parquet")
    os.makedirs(live)
    _write_payments(os.path.join(live, "part-0.parquet"), [(1, "2024-03-01 10:15:00", "10.00"), (2, "2024-03-01 15:30:00", "20.00")])
    jobs.run_hourly_tpv_watermarked(spark, work, max_files=1)
    _write_payments(os.path.join(live, "part-1.parquet"), [(3, "2024-03-01 10:45:00", "5.00"), (4, "2024-03-01 18:00:00", "7.00")])
    out = jobs.run_hourly_tpv_watermarked(spark, work, max_files=1)
    got = sorted((str(r.hour_start), r.payments, str(r.tpv)) for r in out.collect())
    assert got == [("2024-03-01 10:00:00", 1, "10.00"), ("2024-03-01 15:00:00", 1, "20.00")]


def test_upsert_log_compaction_keeps_the_current_table(spark, odd):
    from tillsight.streaming.io import UpsertLog, stream_location

    work = tempfile.mkdtemp(prefix="compact-")
    steps = _split_views(odd, work, 3)
    live = os.path.join(work, "live")
    os.makedirs(os.path.join(live, "transaction_splits.parquet"))

    def land(step):
        for view, path in step:
            if view == "transaction_splits":
                shutil.copy(path, os.path.join(live, "transaction_splits.parquet", os.path.basename(path)))

    land(steps[0])
    jobs.run_daily_approved_sales(spark, live, max_files=1)
    location = stream_location(spark, "daily_approved_sales", os.path.join(live, "transaction_splits.parquet"))
    log = UpsertLog(location.output, ["merchant_id", "day"])
    assert log.compact(spark) is not None
    for step in steps[1:]:
        land(step)
    result = jobs.run_daily_approved_sales(spark, live, max_files=1)
    assert_matches_sql(result, odd, streams.STREAMING_DAILY_APPROVED_SALES_SQL, "after compaction")
    log.compact(spark)
    assert_matches_sql(log.current(spark), odd, streams.STREAMING_DAILY_APPROVED_SALES_SQL, "from snapshot")


def test_a_trigger_returns_the_running_query_and_a_lost_table_is_an_error(spark, tiny):
    from tillsight.streaming.io import stream_location

    work = tempfile.mkdtemp(prefix="trigger-")
    path = os.path.join(work, "transaction_splits.parquet")
    os.makedirs(path)
    assert jobs.run_daily_approved_sales(spark, work).collect() == []
    shutil.copy(os.path.join(tiny, "transaction_splits.parquet"), os.path.join(path, "part-0.parquet"))
    query = jobs.run_daily_approved_sales(spark, work, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(jobs.run_daily_approved_sales(spark, work), tiny, streams.STREAMING_DAILY_APPROVED_SALES_SQL)
    output = stream_location(spark, "daily_approved_sales", path).output
    os.rename(output, output + "-gone")
    with pytest.raises(FileNotFoundError):
        jobs.run_daily_approved_sales(spark, work)


def test_delta_log_snapshots_keep_the_sums(spark, odd, monkeypatch):
    work = tempfile.mkdtemp(prefix="delta-")
    steps = _split_views(odd, work, 3)
    for view in VIEWS:
        os.makedirs(os.path.join(work, f"{view}.parquet"))
    for _, path in itertools.chain(*steps):
        view = os.path.basename(os.path.dirname(path))
        shutil.copy(path, os.path.join(work, f"{view}.parquet", os.path.basename(path)))
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 2)
    for _ in range(2):
        result = jobs.run_completed_line_revenue_daily(spark, work, max_files=1)
        assert_matches_sql(result, odd, streams.STREAMING_COMPLETED_LINE_REVENUE_DAILY_SQL)
    found = [folder for folder, _, _ in os.walk(jobs.stream_location(
        spark, "completed_line_revenue_daily",
        *[os.path.join(work, f"{v}.parquet") for v in ("order_lines", "merchant_orders")],
    ).output)]
    assert any("upto=" in f for f in found) and sum(f.split("/")[-1].startswith("batch_id=") for f in found) > 1
