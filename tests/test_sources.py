"""Dimension CSVs and the JSON-lines audit log."""

import json

from pyspark.sql import functions as F

from watchpost.functions.canonical_json import record_template
from watchpost.operators import audit as AU
from watchpost.sources.tables import (append_json_lines, read_dimension_csv, read_json_lines,
                                      read_table)


def test_dimension_csv_types(spark, tmp_path):
    zones = tmp_path / "zones.csv"
    zones.write_text("zone_id,site_id,zone_name,restricted,extra\n"
                     "S1::ZONE-D,S1,Vault,True,x\nS1::ZONE-A,S1,\"Lobby, east\",false,y\n"
                     "S1::ZONE-B,S1,Dock,,z\n")
    holders = tmp_path / "holders.csv"
    holders.write_text("user_id,badge_id,site_id,role,authorized_zones,valid_from\n"
                       "USR-1,11,S1,guard,S1::ZONE-A; S1::ZONE-D,2026-01-01 00:00:00\n"
                       "USR-2,12,S1,visitor,,2026-02-01 08:30:00\n")
    z = {r["zone_id"]: r for r in read_dimension_csv(spark, str(zones), "zones").collect()}
    assert z["S1::ZONE-D"]["restricted"] is True and z["S1::ZONE-A"]["restricted"] is False
    assert z["S1::ZONE-B"]["restricted"] is None and z["S1::ZONE-A"]["zone_name"] == "Lobby, east"
    h = {r["user_id"]: r for r in read_dimension_csv(spark, str(holders), "badge_holders").collect()}
    assert h["USR-1"]["authorized_zones"] == ["S1::ZONE-A", "S1::ZONE-D"]
    assert h["USR-2"]["authorized_zones"] == [] and h["USR-1"]["badge_id"] == 11


def test_audit_log_round_trip_through_json_lines(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "audit_lines")
    log = str(tmp_path / "audit")
    append_json_lines(stored, log)
    # A made-up record cut short, as a crashed writer might leave it.
    extra = spark.createDataFrame([("TURN-X", '{"turn_id": "TURN-X", "seq": 0, "kind": "dec')],
                                  "chain_id string, line string")
    append_json_lines(extra, log)
    back = read_json_lines(spark, log)
    assert back.count() == stored.count() + 1
    want = {r["chain_id"]: tuple(r) for r in AU.verify_chains(stored).collect()}
    got = {r["chain_id"]: tuple(r) for r in AU.verify_chains(back).collect()}
    got.pop("TURN-X", None)
    assert got == want


def test_damaged_audit_lines_are_kept(spark, tmp_path):
    # Made-up log lines: whole, cut short in the file, without a chain, and blank.
    (tmp_path / "log.json").write_text('{"chain_id":"T1","line":"{}"}\n{"chain_id":"T1","li\n{"line":"{}"}\n\n')
    got = {tuple(r) for r in read_json_lines(spark, str(tmp_path)).collect()}
    assert got == {("T1", "{}"), (None, '{"chain_id":"T1","li'), (None, "{}")}


def test_sealed_arguments_stay_as_proposed(spark):
    # Arguments that look like parts of the record itself.
    args = '{"note":"@@SEQ@@","prev_hash":"x","seq":7}'
    base = spark.createDataFrame([('{"turn_id":"T","kind":"call"}', args)], "base string, args string")
    records = base.select(F.lit("T").alias("chain_id"), F.lit(0).alias("_order"), F.lit("call").alias("kind"),
                          record_template("base", "args").alias("_template"))
    sealed = AU.seal_records(records, None)
    [row] = sealed.collect()
    assert json.loads(row["line"])["args"] == json.loads(args) and json.loads(row["line"])["seq"] == 0
    [check] = AU.verify_chains(sealed.select("chain_id", "line")).collect()
    assert check["valid"]
