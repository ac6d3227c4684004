"""The layer jobs on real CSV files landing in a folder, run the way a scheduler runs them."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillflow.config import IngestConfig
from tillflow.operators.store import ExpiredVersionError
from tillflow.plans.layers import Layers, StopRequested
from tillflow.sources import fs
from tillflow.streaming.ingest import ingest_folder

# Small made-up till exports: a.csv lands first, b.csv (other column order and case, one new
# column) lands later with corrections, rejects and a new key.
A_CSV = (
    "transaction_id,transactional_date,customer_id,payment,price,\n"
    "1,3/7/2021 2:05,11,visa,10.00\n"
    "2,3/7/2021 9:30,12,visa,19.00\n"
    "3,3/7/2021 14:00,13,,19.01\n"
    "4,3/8/2021 8:00,14,visa,5.00\n"
    "4,3/8/2021 7:00,14,visa,6.00\n"
    ",3/8/2021 9:00,15,visa,7.00\n"
    "5,3/8/2021 10:00,16,visa,\n"
)
B_CSV = (
    "PRICE,transaction_id,customer_id,transactional_date,payment,channel\n"
    "25.00,1,11,1/1/2020 0:00,,web\n"
    ",3,13,3/9/2021 1:00,visa,web\n"
    "-2.50,6,17,not a date,visa,shop\n"
    "abc,7,18,3/9/2021 2:00,visa,shop\n"
    "19.00,2,12,3/7/2021 9:30,visa,web\n"
)


def _land(folder: str, name: str, text: str, crlf: bool = False, bom: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    data = text.replace("\n", "\r\n") if crlf else text
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + data.encode("utf-8"))


def _run(spark, base, landing):
    layers = Layers(spark, base)
    ingest_folder(spark, layers, landing)
    layers.run_silver()
    layers.run_gold()
    return layers


def _silver(layers):
    return {r["transaction_id"]: r for r in layers.silver.current().collect()}


def test_two_files_then_rerun_then_restore(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    _land(landing, "a.csv", A_CSV, crlf=True, bom=True)
    layers = _run(spark, base, landing)
    silver = _silver(layers)
    assert sorted(silver) == [1, 2, 3, 4]
    assert silver[4]["amount"] == Decimal("6.00")
    gold = layers.gold().first()
    assert gold["total_records_processed"] == 4
    assert abs(gold["total_transaction_value"] - 54.01) < 1e-9
    assert gold["anomalous_high_value_count"] == 1
    assert layers.bronze().count() == 7
    first_version = layers.silver.max_version()

    _land(landing, "b.csv", B_CSV)
    layers = _run(spark, base, landing)
    silver = _silver(layers)
    assert sorted(silver) == [1, 2, 3, 4, 6]
    assert silver[1]["amount"] == Decimal("25.00") and silver[1]["payment"] is None
    assert silver[3]["amount"] == Decimal("19.01")
    assert silver[6]["transaction_time"] is None and silver[6]["amount"] == Decimal("-2.50")
    gold = layers.gold().first()
    assert abs(gold["total_transaction_value"] - 66.51) < 1e-9
    assert gold["anomalous_high_value_count"] == 2
    bronze = layers.bronze()
    assert bronze.count() == 12
    assert "channel" in bronze.columns
    assert bronze.filter(F.col("channel").isNotNull()).count() == 5
    rescued = bronze.filter("rescued").count()
    assert rescued == 3  # the keyless line, "abc" and "not a date"
    alerts = {r["transaction_id"] for r in layers.alerts().collect()}
    assert alerts == {1, 3}
    metrics = layers.run_metrics().agg(F.sum("inserts"), F.sum("updates"), F.sum("null_dropped"), F.sum("duplicates_dropped")).first()
    assert tuple(metrics) == (5, 2, 4, 1)

    version = layers.silver.max_version()
    layers = _run(spark, base, landing)
    assert layers.silver.max_version() == version
    assert layers.bronze().count() == 12

    layers.restore(first_version)
    restored = _silver(layers)
    assert sorted(restored) == [1, 2, 3, 4]
    assert restored[1]["amount"] == Decimal("10.00")
    assert layers.silver.max_version() == version + 1
    feed = layers.changes().agg(F.sum("sign_count"), F.sum("sign_amount"), F.sum("sign_high")).first()
    assert tuple(feed) == (4, Decimal("54.01"), 1)


def test_bad_files_do_not_block_good_ones(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    _land(landing, "notes.txt", "not a feed\n")
    with open(os.path.join(landing, "junk.csv"), "wb") as fh:
        fh.write(b"\x00\x01\x02garbage\n\x00more\n")  # made-up binary junk for the test
    _land(landing, "Sales Export (2)+web.csv", A_CSV)
    _land(landing, "only_header.csv", "transaction_id,price\n")
    layers = _run(spark, base, landing)
    ledger = {os.path.basename(r["file_name"]): r for r in layers.ledger().collect()}
    assert ledger["junk.csv"]["status"] == "quarantined"
    assert ledger["only_header.csv"]["row_count"] == 0
    assert ledger["Sales Export (2)+web.csv"]["row_count"] == 7
    assert "notes.txt" not in ledger
    assert sorted(_silver(layers)) == [1, 2, 3, 4]


def test_resume_after_stops_matches_clean_run(spark, data_root, tmp_path):
    from tillflow.config import IngestConfig
    from tillflow.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    files, lines = tables.landing_files(spark, folder), tables.landing_lines(spark, folder)
    config = IngestConfig(files_per_batch=3)
    clean = Layers(spark, str(tmp_path / "clean"), config)
    clean.run_bronze(files, lines)
    clean.run_silver()
    base = str(tmp_path / "stopped")
    for budget in (1, 2, 4, 7):
        try:
            layers = Layers(spark, base, config, stop_after_writes=budget)
            layers.run_bronze(files, lines)
            layers.run_silver()
        except StopRequested:
            pass
    layers = Layers(spark, base, config)
    layers.run_bronze(files, lines)
    layers.run_silver()
    cols = ["transaction_id", "user_id", "amount", "transaction_time", "file_name", "payment"]
    a, b = clean.silver.current().select(*cols), layers.silver.current().select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert layers.bronze().count() == clean.bronze().count()
    assert layers.ledger().count() == layers.ledger().select("file_name").distinct().count()


def test_expiry_refuses_short_retention_and_old_restores(spark, tmp_path):
    import datetime as dt

    from tillflow.operators.store import KeyedTable

    clock = iter([dt.datetime(2026, 1, d) for d in range(1, 20)])
    table = KeyedTable(spark, str(tmp_path / "kt"), clock=lambda: next(clock))
    def rows(k, a):
        return spark.createDataFrame([(k, a, "x.csv", 1)], "transaction_id bigint, amount decimal(18,2), file_name string, processed_flag int")

    v1 = table.commit(rows(1, Decimal("1.00")), "WRITE")
    table.commit(rows(1, Decimal("2.00")), "MERGE")
    table.commit(rows(2, Decimal("3.00")), "MERGE")
    with pytest.raises(ValueError):
        table.expire(24)
    horizon = table.expire(24, force=True)
    assert horizon is not None and horizon > v1
    with pytest.raises(ExpiredVersionError):
        table.restore(v1)
    assert {r["transaction_id"]: r["amount"] for r in table.current().collect()} == {1: Decimal("2.00"), 2: Decimal("3.00")}


def _table(spark, rows):
    """Landing tables of made-up files: (modified day, name, lines) each."""
    files = [(i, f"landing/{name}", dt.datetime(2026, 1, day), 1) for i, (day, name, _) in enumerate(rows, 1)]
    lines = [(i, n, text) for i, (_, _, texts) in enumerate(rows, 1) for n, text in enumerate(texts, 1)]
    return (spark.createDataFrame(files, "file_id long, path string, modified_at timestamp, size_bytes long"),
            spark.createDataFrame(lines, "file_id long, line_no int, text string"))


HEADER = "transaction_id,price,store_id"


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_raw_rows_do_not_depend_on_the_batch_size(spark, tmp_path, files_per_batch):
    files, lines = _table(spark, [(1, "a.csv", [HEADER, "1,5.00,007"]), (2, "b.csv", [HEADER, '2,abc,"S"-1', "3,1.00,x,extra"])])
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(files_per_batch=files_per_batch))
    layers.run_bronze(files, lines)
    rows = {r.transaction_id: (r.store_id, r.rescued, r._rescued_data) for r in layers.bronze().collect()}
    assert rows == {1: ("007", False, None), 2: ('"S"-1', True, '{"price":"abc"}'), 3: ("x", True, '{"_surplus_4":"extra"}')}


def test_more_batches_need_no_more_writing_jobs(spark, tmp_path, monkeypatch):
    files, lines = _table(spark, [(day, f"{day}.csv", [HEADER, f"{day},5.00,x"]) for day in (1, 2, 3, 4)])
    writes, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: (writes.append(args), write(self, *args, **options)))
    counts = []
    for n in (1, 4):
        layers = Layers(spark, str(tmp_path / f"l{n}"), IngestConfig(files_per_batch=n))
        layers.run_bronze(files, lines)
        counts.append(len(writes))
        writes.clear()
        assert layers.last_batch() == 4 // n - 1 and layers.bronze().count() == 4
    assert counts[0] == counts[1]


def test_a_misfit_amount_is_not_replaced_by_its_alias(spark, tmp_path):
    files, lines = _table(spark, [(1, "a.csv", ["transaction_id,amount,price", "1,abc,5.00", "2,,5.00", "3,4.00,5.00"])])
    layers = Layers(spark, str(tmp_path / "l"))
    layers.run_all(files, lines)
    assert {r.transaction_id: float(r.amount) for r in layers.silver.current().collect()} == {2: 5.0, 3: 4.0}


def test_a_line_without_a_key_takes_a_blank_amount_from_its_alias(spark, tmp_path):
    files, lines = _table(spark, [(1, "a.csv", ["transaction_id,amount,price", ",,5.00"]), (2, "b.csv", ["transaction_id,amount,price", "2,1.00,"])])
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(files_per_batch=1))
    layers.run_bronze(files, lines)
    assert {r.file_id: float(r.amount) for r in layers.feed(layers.bronze()).collect()} == {1: 5.0, 2: 1.0}
    assert not os.listdir(tmp_path / "l" / "_staging")  # the ordered copy of the lines is gone


def test_a_line_without_a_key_keeps_an_amount_that_fits(spark, tmp_path):
    files, lines = _table(spark, [(1, "a.csv", ["transaction_id,amount,price", ",4.00,5.00", ",abc,5.00"])])
    layers = Layers(spark, str(tmp_path / "l"))
    layers.run_bronze(files, lines)
    assert {r.line_no: r.amount for r in layers.feed(layers.bronze()).collect()} == {2: Decimal("4.00"), 3: None}


def test_merging_shuffles_no_raw_rows_to_leave_files_out(spark, tmp_path, monkeypatch):
    files, lines = _table(spark, [(1, "a.csv", [HEADER, "1,5.00,x"]), (2, "b.csv", [HEADER, "2,6.00,x"])])
    layers, plans, merge = Layers(spark, str(tmp_path / "l")), [], Layers.merge_batch

    def planned(self, raw, batch):
        plans.append(raw._jdf.queryExecution().executedPlan().toString())
        return merge(self, raw, batch)

    monkeypatch.setattr(Layers, "merge_batch", planned)
    layers.run_bronze(files, lines)
    layers.run_silver()
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert sorted(_silver(layers)) == [1, 2]


def test_raw_rows_survive_compaction_expiry_and_compaction(spark, tmp_path):
    content = [(day, f"{day}.csv", [HEADER, f"{day},5.00,x"]) for day in (1, 2, 3)]
    layers = Layers(spark, str(tmp_path / "l"))
    layers.run_bronze(*_table(spark, content[:2]))
    layers.compact_bronze()
    for folder in layers.superseded_raw_files():
        assert fs.delete_created(spark, folder)
    assert layers.bronze().count() == 2
    layers.run_bronze(*_table(spark, content))
    layers.compact_bronze()
    assert sorted(r.transaction_id for r in layers.bronze().collect()) == [1, 2, 3]


def test_folder_names_with_pattern_characters_and_late_old_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    layers = Layers(spark, str(tmp_path / "l"))
    for n, (name, day) in enumerate([("Sales [1].csv", 20), ("a {b}*?.csv", 10)], 1):
        (landing / name).write_text(f"{HEADER}\n1,{n}.00,x\n{n}0,1.00,y\n")
        os.utime(landing / name, (day * 86400, day * 86400))
        ingest_folder(spark, layers, str(landing))
    layers.run_silver()
    assert {r.transaction_id: float(r.amount) for r in layers.silver.current().collect()} == {1: 2.0, 10: 1.0, 20: 1.0}


def test_a_file_of_rejects_has_metrics_and_a_lost_checkpoint_loses_nothing(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    _land(landing, "rejects.csv", "transaction_id,price\n,1.00\n,2.00\n")  # made up: no line has a key
    layers = _run(spark, base, landing)
    assert [(r.version, r.input_rows, r.null_dropped, r.merged_rows) for r in layers.run_metrics().collect()] == [(None, 2, 2, 0)]

    _land(landing, "a.csv", A_CSV)
    _run(spark, base, landing)
    os.rename(os.path.join(base, "_checkpoints", "silver"), str(tmp_path / "lost"))
    _land(landing, "b.csv", B_CSV)
    layers = _run(spark, base, landing)
    assert {k: r["amount"] for k, r in _silver(layers).items()} == {
        1: Decimal("25.00"), 2: Decimal("19.00"), 3: Decimal("19.01"), 4: Decimal("6.00"), 6: Decimal("-2.50")}
    assert layers.changes().agg(F.sum("sign_count"), F.sum("sign_amount")).first()[:] == (5, Decimal("66.51"))


def _keys(layers):
    return sorted(r.transaction_id for r in layers.silver.current().select("transaction_id").collect())


@pytest.mark.parametrize("lost", [("landing",), ("silver",), ("landing", "silver")])
def test_a_lost_checkpoint_loses_and_doubles_nothing(spark, tmp_path, lost):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    _land(landing, "a.csv", A_CSV)
    first = _run(spark, base, landing)
    version, metrics = first.silver.max_version(), first.run_metrics().count()
    for name in lost:
        os.rename(os.path.join(base, "_checkpoints", name), str(tmp_path / f"lost-{name}"))
    layers = _run(spark, base, landing)
    assert (layers.silver.max_version(), layers.run_metrics().count(), layers.bronze().count()) == (version, metrics, 7)
    _land(landing, "b.csv", B_CSV)
    layers = _run(spark, base, landing)
    assert layers.bronze().count() == 12 and _keys(layers) == [1, 2, 3, 4, 6]


def test_a_batch_left_unfinished_by_a_lost_checkpoint_is_finished(spark, tmp_path):
    files, lines = _table(spark, [(1, "a.csv", [HEADER, "1,5.00,x"]), (2, "b.csv", [HEADER, "2,6.00,x"])])
    base = str(tmp_path / "l")
    for writes in (4, 6):
        with pytest.raises(StopRequested):
            Layers(spark, f"{base}{writes}", stop_after_writes=writes).run_all(files, lines)
        if os.path.exists(f"{base}{writes}/_checkpoints"):
            os.rename(f"{base}{writes}/_checkpoints", str(tmp_path / f"lost{writes}"))
        layers = Layers(spark, f"{base}{writes}")
        layers.run_all(files, lines)
        assert _keys(layers) == [1, 2] and layers.bronze().count() == 2 and layers.ledger().count() == 2, writes


def test_files_that_land_after_a_stop_before_the_listing(spark, tmp_path):
    content = [(day, f"{day}.csv", [HEADER, f"{day},5.00,x"]) for day in (1, 2)]
    with pytest.raises(StopRequested):
        Layers(spark, str(tmp_path / "l"), stop_after_writes=1).run_bronze(*_table(spark, content[:1]))
    layers = Layers(spark, str(tmp_path / "l"))
    layers.run_bronze(*_table(spark, content))
    assert sorted(r.transaction_id for r in layers.bronze().collect()) == [1, 2]


def test_headers_named_like_lineage_columns(spark, tmp_path):
    header = "transaction_id,price,file_name,Rescued,batch_id,file_name_"
    files, lines = _table(spark, [(1, "a.csv", [header, "1,5.00,mine,r,7,other"]), (2, "b.csv", [header, "2,5.00,,,,"])])
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(files_per_batch=1))
    layers.run_all(files, lines)
    row = layers.bronze().filter("transaction_id = 1").first()
    assert (row.file_name, row.file_name__, row.Rescued_, row.batch_id_, row.file_name_) == ("landing/a.csv", "mine", "r", "7", "other")
    assert _keys(layers) == [1, 2]


def test_renumbered_files_are_refused(spark, tmp_path):
    files, lines = _table(spark, [(2, "b.csv", [HEADER, "1,5.00,x"])])
    Layers(spark, str(tmp_path / "l")).run_bronze(files, lines)
    files, lines = _table(spark, [(1, "a.csv", [HEADER, "2,5.00,x"]), (2, "b.csv", [HEADER, "1,5.00,x"])])
    with pytest.raises(ValueError, match="another file"):
        Layers(spark, str(tmp_path / "l")).run_bronze(files, lines)


def test_compaction_before_the_keyed_table_has_merged_loses_no_row(spark, tmp_path):
    files, lines = _table(spark, [(i, f"{i}.csv", [HEADER, f"{i},5.00,x"]) for i in (1, 2, 3)])
    base, days = str(tmp_path / "l"), [0]
    config = IngestConfig(files_per_batch=1, clock=lambda: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days[0]))
    layers = Layers(spark, base, config)
    layers.run_bronze(files, lines)
    layers.compact_bronze()
    assert layers.superseded_raw_files() == []  # the keyed table still needs them
    layers = Layers(spark, base, config)
    layers.run_silver()
    assert _keys(layers) == [1, 2, 3]
    days[0] = 3
    assert len(layers.superseded_raw_files()) == 3 and layers.expire_bronze(168) == []
    days[0] = 8
    removed = layers.expire_bronze(168)
    assert len(removed) == 3 and all(gone for *_, gone in removed) and layers.expire_bronze(168) == []
    more, more_lines = _table(spark, [(i, f"{i}.csv", [HEADER, f"{i},5.00,x"]) for i in (1, 2, 3, 4)])
    layers.run_all(more, more_lines)
    assert _keys(layers) == [1, 2, 3, 4] and layers.bronze().count() == 4
    layers.compact_bronze()
    days[0] = 17
    assert [os.path.basename(folder) for folder, *_ in layers.expire_bronze(168)] == ["bronze_upto=2", "batch_id=3"]
    assert layers.bronze().count() == 4


def test_another_key(spark, tmp_path):
    header = "transaction_id,price,product_id"
    files, lines = _table(spark, [(1, "a.csv", [header, "1,5.00,P1", "2,7.00,P1", ",1.00,P2", "3,2.00,"])])
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(key="product_id", required=("amount",)))
    assert layers.run_all(files, lines).first().total_transaction_value == 8.0
    assert {(r.product_id, float(r.amount)) for r in layers.silver.current().collect()} == {("P1", 7.0), ("P2", 1.0)}
    assert {(r.product_id, r.change) for r in layers.changes().collect()} == {("P1", "insert"), ("P2", "insert")}
    assert layers.bronze().filter("rescued").count() == 1


def test_a_micro_batch_delivered_twice_changes_nothing(spark, tmp_path):
    files, lines = _table(spark, [(1, "a.csv", [HEADER, "1,5.00,x"]), (2, "b.csv", [HEADER, "1,9.00,x"])])
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(files_per_batch=1))
    layers.run_bronze(files, lines)
    first = layers.bronze().filter("file_id = 1").drop("batch_id")
    layers.merge_batch(first, "s-0")
    layers.merge_batch(layers.bronze().filter("file_id = 2").drop("batch_id"), "s-1")
    before = layers.silver.current().collect(), layers.silver.max_version(), layers.run_metrics().count()
    layers.merge_batch(first, "s-0")
    assert (layers.silver.current().collect(), layers.silver.max_version(), layers.run_metrics().count()) == before


def test_files_taken_out_of_the_keyed_table_stay_out(spark, tmp_path):
    # made-up exports: the second is bad, the third repeats one of its keys
    header = "transaction_id,amount\n"
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    for name, text in (("a.csv", "1,1.00\n2,2.00\n"), ("b.csv", "1,91.00\n2,92.00\n3,93.00\n4,94.00\n"), ("c.csv", "3,3.00\n")):
        _land(landing, name, header + text)
        layers = _run(spark, base, landing)
    amounts = lambda layers: {key: float(row["amount"]) for key, row in _silver(layers).items()}
    bad = layers.seen().filter(F.col("path").endswith("b.csv")).select("file_id")
    version = layers.rebuild_without(bad)
    layers.run_gold()
    assert amounts(layers) == {1: 1.0, 2: 2.0, 3: 3.0}
    assert layers.gold().first()["total_transaction_value"] == 6.0 and layers.alerts().isEmpty()
    assert layers.silver.as_of(version - 1).count() == 4 and layers.bronze().count() == 7
    feed = layers.changes().agg(F.sum("sign_count"), F.sum("sign_amount"), F.sum("sign_high")).first()
    assert tuple(feed) == (3, Decimal("6.00"), 0)
    assert layers.rebuild_without(bad) is None

    os.rename(os.path.join(base, "_checkpoints"), str(tmp_path / "lost"))  # every raw row is delivered again
    _land(landing, "d.csv", header + "4,4.00\n")
    assert amounts(_run(spark, base, landing)) == {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0}


def test_a_file_left_out_before_its_rows_are_merged(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "base")
    _land(landing, "a.csv", A_CSV)
    layers = Layers(spark, base)
    ingest_folder(spark, layers, landing)
    assert layers.rebuild_without(layers.seen().select("file_id")) is None
    layers.run_silver()
    assert layers.silver.current().isEmpty() and layers.bronze().count() == 7


def test_a_backlog_is_merged_in_few_steps_of_whole_batches(spark, tmp_path):
    content = [(1, f"{i}.csv", [HEADER, f"{i % 3},{i}.00,1"]) for i in range(7)]
    layers = Layers(spark, str(tmp_path / "l"), IngestConfig(files_per_batch=1))
    layers.run_bronze(*_table(spark, content), after_batch=layers.run_silver)
    assert [(r.batch_id, r.files, r.rows) for r in layers.batches().orderBy("batch_id").collect()] == [(i, 1, 1) for i in range(7)]
    assert layers.silver.own_versions() == [1, 2, 3]  # files 0, 1 to 2 and 3 to 6
    assert {r.transaction_id: int(r.amount) for r in layers.silver.current().collect()} == {0: 6, 1: 4, 2: 5}
    assert layers.changes().count() == 7
