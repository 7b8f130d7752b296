from decimal import Decimal
from datetime import datetime, timedelta

from sparkloom.sources.tables import SCHEMAS
from sparkloom.streaming import jobs as J


def _purchases(spark, rows):
    base = datetime(2026, 1, 1)
    data = [(t, c, Decimal(tot) if tot is not None else None, 1, "d", base + timedelta(hours=h))
            for t, c, tot, h in rows]
    return spark.createDataFrame(data, SCHEMAS["purchases"])


# made-up batches: a repeated delivery in a later batch, a late row, a null customer
BATCHES = [
    [(1, 1, "10.00", 5), (2, 1, "20.00", 6)],
    [(3, 2, "5.00", 7), (1, 1, "10.00", 5)],
    [(4, 1, None, 1), (5, None, "9.00", 8)],
]


def _arrive(spark, folder, batch):
    _purchases(spark, batch).coalesce(1).write.mode("append").parquet(str(folder))


def test_customer_totals_restart(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    for batch in BATCHES[:2]:
        _arrive(spark, src, batch)
    J.run_to_end(J.start_customer_totals(spark, str(src), str(out), str(ck), files_per_batch=1))
    # stop, more data arrives, restart from the saved state
    _arrive(spark, src, BATCHES[2])
    J.run_to_end(J.start_customer_totals(spark, str(src), str(out), str(ck), files_per_batch=1))
    got = {r.cust_id: (r.num_trans, r.total_sum) for r in J.customer_totals_table(spark, str(out)).collect()}
    assert got == {1: (3, Decimal("30.00")), 2: (1, Decimal("5.00"))}


def test_ingest_no_loss_no_duplicates(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    for batch in BATCHES:
        _arrive(spark, src, batch)
        J.run_to_end(J.start_purchases_ingest(spark, str(src), str(out), str(ck)))
    rows = J.ingested_purchases(spark, str(out)).collect()
    assert sorted(r.trans_id for r in rows) == [1, 2, 3, 4, 5]


def test_json_extremes_stream(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    # made-up reading bodies, one of them truncated
    docs = [[(1, '{"flag": "ok", "ele": 5}'), (2, '{"flag": "OK", "ele": -3}')],
            [(3, '{"flag": "ok", "ele": 9}'), (4, '{"flag": "ok", "ele": 1'), (5, '{"ele": 2}')]]
    for batch in docs:
        spark.createDataFrame(batch, SCHEMAS["reading_docs"]).coalesce(1) \
            .write.mode("append").parquet(str(src))
        J.run_to_end(J.start_json_group_extremes(spark, str(src), str(out), str(ck)))
    got = {r.flag: (r.max_ele, r.min_ele) for r in J.json_group_extremes_table(spark, str(out)).collect()}
    assert got == {"ok": (9, 5), "OK": (-3, -3), None: (2, 2)}


def test_compact_keeps_the_current_rows(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    for batch in BATCHES:
        _arrive(spark, src, batch)
        J.run_to_end(J.start_customer_totals(spark, str(src), str(out), str(ck)))
    current = sorted(tuple(r) for r in J.customer_totals_table(spark, str(out)).collect())
    compacted = J.compact(spark, str(out), ["cust_id"], str(tmp_path / "compact"))
    assert sorted(tuple(r) for r in compacted.select("cust_id", "num_trans", "total_sum").collect()) == current


def _forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as when a run dies after
    writing a batch's output but before recording the batch as done."""
    commits = sorted((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()
    return int(last.name)


def test_replayed_batch_writes_no_duplicates(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    for batch in BATCHES:
        _arrive(spark, src, batch)
    J.run_to_end(J.start_purchases_ingest(spark, str(src), str(out), str(ck), files_per_batch=1))
    replayed = _forget_last_commit(ck)
    J.run_to_end(J.start_purchases_ingest(spark, str(src), str(out), str(ck), files_per_batch=1))
    assert (ck / "commits" / str(replayed)).exists()
    rows = J.ingested_purchases(spark, str(out)).collect()
    assert sorted(r.trans_id for r in rows) == [1, 2, 3, 4, 5]


def test_replayed_batch_keeps_totals(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    for batch in BATCHES:
        _arrive(spark, src, batch)
    J.run_to_end(J.start_customer_totals(spark, str(src), str(out), str(ck), files_per_batch=1))
    replayed = _forget_last_commit(ck)
    J.run_to_end(J.start_customer_totals(spark, str(src), str(out), str(ck), files_per_batch=1))
    assert (ck / "commits" / str(replayed)).exists()
    got = {r.cust_id: (r.num_trans, r.total_sum) for r in J.customer_totals_table(spark, str(out)).collect()}
    assert got == {1: (3, Decimal("30.00")), 2: (1, Decimal("5.00"))}


def test_state_partitions_fixed_at_first_start(spark, tmp_path):
    src, out, ck = tmp_path / "src", tmp_path / "out", tmp_path / "ck"
    width = spark.conf.get("spark.sql.shuffle.partitions")
    _arrive(spark, src, BATCHES[0])
    J.run_to_end(J.start_purchases_ingest(spark, str(src), str(out), str(ck), state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == width
    assert sorted(p.name for p in (ck / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    # a restart with another width keeps the partitions the checkpoint was made with
    _arrive(spark, src, BATCHES[1])
    J.run_to_end(J.start_purchases_ingest(spark, str(src), str(out), str(ck), state_partitions=5))
    assert sorted(p.name for p in (ck / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert sorted(r.trans_id for r in J.ingested_purchases(spark, str(out)).collect()) == [1, 2, 3]
