import os

import pytest
from pyspark.sql import functions as F

from domusight.plans import registry as reg
from domusight.sources.registry_text import read_registry_text
from tests import registry_model as model
from tests.conftest import data_root
from tests.oracle import assert_same

SQL_REPORTS = [
    ("registry_ingest", reg.REGISTRY_INGEST_SQL),
    ("validate_registrations", reg.VALIDATE_REGISTRATIONS_SQL),
    ("registry_next_suffix", reg.REGISTRY_NEXT_SUFFIX_SQL),
    ("registry_duplicate_machines", reg.REGISTRY_DUPLICATE_MACHINES_SQL),
    ("registry_suffix_conflicts", reg.REGISTRY_SUFFIX_CONFLICTS_SQL),
    ("registry_address_capacity", reg.REGISTRY_ADDRESS_CAPACITY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", SQL_REPORTS, ids=[n for n, _ in SQL_REPORTS])
def test_registry_reports_match_sql(spark, tables, name, sql):
    d = os.path.join(data_root(), tables)
    job = getattr(reg, f"{name}_job")
    kwargs = {"table_dir": None} if name == "registry_ingest" else {}
    assert_same(job(spark, d, **kwargs), sql, d)


def _lines(spark, d):
    return spark.read.parquet(f"{d}/registry_lines.parquet")


def _requests(spark, d):
    return spark.read.parquet(f"{d}/registration_requests.parquet")


def _model_inputs(spark, d):
    lines = [(r.line_no, r.line) for r in _lines(spark, d).collect()]
    requests = [(r.seq, r.machine_id, r.public_key, r.client_name) for r in _requests(spark, d).collect()]
    return lines, requests


def _rows(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_upsert_equals_one_request_at_a_time(spark, tables):
    d = os.path.join(data_root(), tables)
    lines, requests = _model_inputs(spark, d)
    want_registry, want_outcomes = model.apply(model.entries(lines), requests)
    registry, outcomes = reg.registry_upsert(reg.registry_entries(_lines(spark, d)), _requests(spark, d))
    cols = ["seq", "machine_id", "client_name", "assigned_ip", "is_new", "error"]
    assert _rows(outcomes, cols) == sorted(tuple(o[c] for c in cols) for o in want_outcomes)
    ecols = reg.ENTRY_COLUMNS
    assert _rows(registry, ecols) == sorted(tuple(e[c] for c in ecols) for e in want_registry)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_batches_in_seq_order_equal_one_batch(spark, tables):
    d = os.path.join(data_root(), tables)
    requests = _requests(spark, d)
    cut = requests.agg(F.percentile_approx("seq", 0.5)).first()[0]
    entries = reg.registry_entries(_lines(spark, d))
    whole, _ = reg.registry_upsert(entries, requests)
    first, out1 = reg.registry_upsert(entries, requests.where(F.col("seq") <= cut))
    second, out2 = reg.registry_upsert(first, requests.where(F.col("seq") > cut))
    cols = reg.ENTRY_COLUMNS
    assert _rows(second, cols) == _rows(whole, cols)
    _, all_out = reg.registry_upsert(entries, requests)
    ocols = ["seq", "assigned_ip", "is_new", "error"]
    assert sorted(_rows(out1, ocols) + _rows(out2, ocols)) == _rows(all_out, ocols)


def test_hand_made_registry(spark):
    # Made-up registry lines and keys for the test.
    text = ["# comment", "m1|one|key1|2", "old|key2|9", "m2|two|key3|x", "m1|again|key4|4|extra", "too|short"]
    lines = spark.createDataFrame(list(enumerate(text, start=1)), "line_no bigint, line string")
    entries = reg.registry_entries(lines)
    assert [r.ip for r in entries.orderBy("line_no").collect()] == ["10.0.0.2", "10.0.0.9", "10.0.0.x", "10.0.0.4"]
    assert reg.registry_next_suffix(entries).first().next_suffix == 10
    k20, k19 = "k" * 20, "k" * 19
    requests = spark.createDataFrame(
        [(1, "m1", k20, None), (2, "m9", k19, "nine"), (3, "unknown", k20, ""), (4, "m9", k20, "nine"),
         (5, "m9", k20, "later"), (6, "m2", k20, "two")],
        "seq bigint, machine_id string, public_key string, client_name string")
    registry, outcomes = reg.registry_upsert(entries, requests)
    got = [(r.seq, r.assigned_ip, r.is_new, r.error) for r in outcomes.orderBy("seq").collect()]
    assert got == [
        (1, "10.0.0.4", False, None), (2, None, None, "invalid_public_key"), (3, "10.0.0.10", True, None),
        (4, "10.0.0.11", True, None), (5, "10.0.0.11", False, None), (6, None, None, "invalid_suffix"),
    ]
    names = {(r.machine_id, r.ip): r.name for r in registry.collect()}
    assert names[("m1", "10.0.0.2")] == names[("m1", "10.0.0.4")] == "client-m1"
    assert names[("m9", "10.0.0.11")] == "later"
    assert names[("m2", "10.0.0.x")] == "two"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_text_export_round_trip(spark, tables, scratch):
    d = os.path.join(data_root(), tables)
    entries = reg.registry_entries(_lines(spark, d))
    path = os.path.join(scratch, "clients")
    reg.write_registry(entries, path)
    again = reg.registry_entries(read_registry_text(spark, path))
    cols = [c for c in reg.ENTRY_COLUMNS if c != "line_no"]
    def ordered(df):
        return [tuple(r[c] for c in cols) for r in df.orderBy("line_no").collect()]

    assert ordered(again) == ordered(entries)


def test_missing_registry_text_is_empty(spark, scratch):
    assert read_registry_text(spark, os.path.join(scratch, "absent")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changes_match_model(spark, tables):
    d = os.path.join(data_root(), tables)
    lines, requests = _model_inputs(spark, d)
    before = model.entries(lines)
    after, outcomes = model.apply(before, requests)
    reached = {}
    for o in outcomes:
        if o["error"] is None:
            reached[o["machine_id"]] = max(reached.get(o["machine_id"], 0), o["seq"])
    want = []
    for mid, last in reached.items():
        had = any(e["machine_id"] == mid and not e["is_legacy"] for e in before)
        mine = [e for e in after if e["machine_id"] == mid and not e["is_legacy"]]
        want.append((mid, "updated" if had else "added", len(mine), mine[0]["name"], mine[0]["public_key"], last))
    got = reg.registry_changes(reg.registry_entries(_lines(spark, d)), _requests(spark, d))
    assert _rows(got, ["machine_id", "change", "entries", "name", "public_key", "last_seq"]) == sorted(want)


def test_missing_registry_table_is_an_empty_registry(spark, tiny_dir, scratch):
    import shutil

    tables_dir = os.path.join(scratch, "tables")
    os.makedirs(tables_dir)
    shutil.copy(os.path.join(tiny_dir, "registration_requests.parquet"), tables_dir)
    assert reg.registry_ingest_job(spark, tables_dir, table_dir=os.path.join(scratch, "reg")).count() == 0
    assert reg.registry_next_suffix_job(spark, tables_dir).first().next_suffix == 2
    outcomes = reg.registry_upsert_job(spark, tables_dir, table_dir=os.path.join(scratch, "reg2"))
    new = outcomes.where("is_new").orderBy("seq").collect()
    assert [r.assigned_ip for r in new] == [f"10.0.0.{i}" for i in range(2, 2 + len(new))]


def test_address_capacity_flags_suffixes_outside_the_network(spark):
    # Made-up registry lines for the test.
    text = ["a|one|k1|2", "b|two|k2|255", "c|three|k3|0", "legacy|k4|7", "d|four|k5|x"]
    lines = spark.createDataFrame(list(enumerate(text, start=1)), "line_no bigint, line string")
    row = reg.registry_address_capacity(reg.registry_entries(lines)).first()
    assert tuple(row) == (5, 4, 255, 1, 1, 0)
