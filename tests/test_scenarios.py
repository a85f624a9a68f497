"""Operator behaviour on small rows built by the tests, including odd rows.

All names, addresses and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.currency import currency_names
from starloom.functions.dates import date_from_text
from starloom.operators import dimensions as D
from starloom.operators.calendar import dim_date
from starloom.operators.facts import assign_serial_ids, fact_delta
from starloom.operators.versions import latest_for_keys, latest_row_versions, version_history
from starloom.schemas import SOURCES
from starloom.sources import packets as PK

T0 = dt.datetime(2024, 1, 1)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def log(spark, table, rows):
    return spark.createDataFrame(rows, SOURCES[table].log_schema)


def address(aid, country, check, seq=0, phone="0123"):
    return (aid, "1 Made-up Road", None, None, "Testville", "01234", country, phone, ts(0), ts(check - 1),
            ts(check), seq)


def counterparty(cid, name, addr, check, seq=0):
    return (cid, name, addr, None, None, ts(0), ts(check - 1), ts(check), seq)


def staff_row(sid, first, dept, check, seq=0):
    return (sid, first, "Tester", dept, f"{first}@example.test", ts(0), ts(check - 1), ts(check), seq)


def department(did, name, location, check, seq=0):
    return (did, name, location, "Manager", ts(0), ts(check - 1), ts(check), seq)


def rows_of(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_latest_is_capture_order_not_source_time(spark):
    # The second check captured an older version late; capture order wins.
    cp = log(spark, "counterparty", [
        counterparty(1, "New name", 10, check=10),
        (1, "Old name", 10, None, None, ts(0), ts(1), ts(20), 0),
        counterparty(2, "Two a", 10, check=10, seq=1),
        counterparty(2, "Two b", 10, check=10, seq=2),
    ])
    latest = rows_of(latest_row_versions(cp, "counterparty_id"), "counterparty_id")
    assert latest[1]["counterparty_legal_name"] == "Old name"
    assert latest[2]["counterparty_legal_name"] == "Two b"
    as_of = rows_of(latest_row_versions(cp, "counterparty_id", ts(15)), "counterparty_id")
    assert as_of[1]["counterparty_legal_name"] == "New name"


def test_history_rank_counts_exact_repeats_once(spark):
    ad = log(spark, "address", [address(1, "A", 10), address(1, "A", 10), address(1, "B", 20)])
    ranks = sorted((r["country"], r["version_rank"]) for r in version_history(ad, "address_id").collect())
    assert ranks == [("A", 1), ("B", 2)]


def test_latest_for_keys_ignores_unknown_null_and_repeated_ids(spark):
    cp = log(spark, "counterparty", [counterparty(1, "One", 10, 10), counterparty(2, "Two", 10, 10)])
    keys = spark.createDataFrame([(1,), (1,), (None,), (99,)], "counterparty_id long")
    got = latest_for_keys(cp, "counterparty_id", keys).collect()
    assert [r["counterparty_id"] for r in got] == [1]


def test_cascade_does_not_revive_a_child_that_moved_away(spark):
    # Counterparty 1 moves from address 10 to 11 at check 20; address 10 then
    # changes at check 30. Counterparty 2 still points at address 10.
    ad = log(spark, "address", [address(10, "A", 10), address(11, "B", 10), address(10, "A2", 30)])
    cp = log(spark, "counterparty", [
        counterparty(1, "Mover", 10, 10), counterparty(2, "Stayer", 10, 10), counterparty(1, "Mover", 11, 20),
    ])
    cascaded = rows_of(D.cascade_address(cp, ad, ts(25), ts(30)), "counterparty_id")
    assert set(cascaded) == {2}
    assert cascaded[2]["counterparty_legal_country"] == "A2"
    refresh = rows_of(D.counterparty_refresh(cp, ad, ts(15), ts(30)), "counterparty_id")
    assert set(refresh) == {1, 2}
    assert refresh[1]["counterparty_legal_country"] == "B"
    # A changed parent without children yields nothing.
    lonely = log(spark, "address", [address(12, "C", 10), address(12, "C2", 40)])
    assert D.cascade_address(cp, lonely, ts(35), ts(40)).count() == 0


def test_staff_location_default_and_missing_department(spark):
    dp = log(spark, "department", [department(1, "Sales", None, 10), department(2, "Ops", "", 10)])
    st = log(spark, "staff", [staff_row(1, "Ann", 1, 10), staff_row(2, "Bo", 2, 10), staff_row(3, "Cy", 9, 10)])
    got = rows_of(D.dim_staff(st, dp), "staff_id")
    assert got[1]["location"] == "Undefined"
    assert got[2]["location"] == ""
    assert got[3]["location"] == "Undefined" and got[3]["department_name"] is None


def test_upsert_overwrites_every_column_including_nulls(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, v string, w string")
    delta = spark.createDataFrame([(2, "b2", None), (3, "c", "z")], "k long, v string, w string")
    got = rows_of(D.upsert(target, delta, "k"), "k")
    assert got == {1: {"k": 1, "v": "a", "w": "x"}, 2: {"k": 2, "v": "b2", "w": None},
                   3: {"k": 3, "v": "c", "w": "z"}}
    again = rows_of(D.upsert(D.upsert(target, delta, "k"), delta, "k"), "k")
    assert again == got
    twice = spark.createDataFrame([(4, "first", None, 1), (4, "last", None, 2)], "k long, v string, w string, o int")
    last = rows_of(D.upsert(target, twice, "k", F.col("o")), "k")
    assert last[4]["v"] == "last"


def test_currency_names_unknown_and_lower_case_codes_are_null(spark):
    cu = log(spark, "currency", [(1, "GBP", ts(0), ts(0), ts(1), 0), (2, "gbp", ts(0), ts(0), ts(1), 1),
                                 (3, "XYZ", ts(0), ts(0), ts(1), 2), (4, "JPY ", ts(0), ts(0), ts(1), 3)])
    got = {r["currency_id"]: r["currency_name"] for r in D.dim_currency(cu, currency_names(spark)).collect()}
    assert got == {1: "Pound Sterling", 2: None, 3: None, 4: None}


def test_calendar_weekday_names_and_leap_day(spark):
    cal = {r["date_id"]: r for r in dim_date(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 3)).collect()}
    assert len(cal) == 5
    leap = cal[dt.date(2024, 2, 29)]
    assert (leap["day_name"], leap["month_name"], leap["quarter"]) == ("Thursday ", "February ", 1)
    sunday = cal[dt.date(2024, 3, 3)]
    assert sunday["day_of_week"] == 7 and sunday["day_name"] == "Sunday   "
    assert dim_date(spark).count() == 4018


@pytest.mark.parametrize("text,valid", [
    ("2024-02-29", True), (" 2024-03-05", True), ("2025-6-1", True), ("2023-02-29", False),
    ("31/12/2024", False), ("20240705", False), ("", False), ("2024-13-01", False),
])
def test_date_text_rules(spark, text, valid):
    got = spark.createDataFrame([(text,)], "s string").select(date_from_text("s").alias("d")).first()["d"]
    assert (got is not None) == valid


def test_fact_delta_splits_times_and_keeps_text_dates(spark):
    so = log(spark, "sales_order", [
        (5, dt.datetime(2024, 1, 5, 10, 0, 0), dt.datetime(2024, 1, 5, 10, 0, 0, 120000), 1, 2, 3, 4,
         Decimal("2.61"), 1, "2024-6-1", None, 7, ts(10), 0),
        (5, dt.datetime(2024, 1, 5, 10, 0, 0), dt.datetime(2024, 1, 5, 10, 0, 0, 120000), 1, 2, 3, 4,
         Decimal("2.61"), 1, "2024-6-1", None, 7, ts(20), 0),
    ])
    rows = fact_delta(so).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["created_time"], r["last_updated_time"]) == ("10:00:00.000000", "10:00:00.120000")
    assert r["agreed_delivery_date"] == "2024-6-1" and r["agreed_payment_date"] is None
    assert r["sales_staff_id"] == 2


def test_serial_ids_equal_a_global_numbering(spark):
    # One large group (like the backfill check) spread over many id buckets.
    rows = [(0, k, s) for k in range(0, 3000, 7) for s in (1, 0)] + [(g, k, 0) for g in (1, 2) for k in (5, 1)]
    df = spark.createDataFrame(rows, "g long, k long, s int")
    got = assign_serial_ids(df, "g", "k", "s", start=100, bucket_width=64).collect()
    expected = {key: i + 101 for i, key in enumerate(sorted(rows))}
    assert {(r["g"], r["k"], r["s"]): r["sales_record_id"] for r in got} == expected


def test_packet_json_format_and_round_trip(spark, scratch):
    # Made-up text with quotes, a backslash, a tab, accents and an emoji.
    so = log(spark, "sales_order", [
        (1, dt.datetime(2024, 1, 5, 10, 0, 0), dt.datetime(2024, 1, 5, 10, 0, 0, 500000), 2, 3, 4, 5,
         Decimal("2.60"), 6, 'Zoë "q" \\ \t 😀', None, 8, ts(10), 0),
        (2, dt.datetime(2024, 1, 5, 10, 0, 0), dt.datetime(2024, 1, 5, 10, 0, 0), None, 3, 4, None,
         None, 6, "2024-01-09", "2024-02-01", 8, ts(10), 1),
    ])
    rows = {r["row_seq"]: r["json"] for r in PK.packet_rows(so, "sales_order").collect()}
    expected = json.dumps({
        "sales_order_id": 1, "created_at": "2024-01-05 10:00:00.000000",
        "last_updated": "2024-01-05 10:00:00.500000", "design_id": 2, "staff_id": 3, "counterparty_id": 4,
        "units_sold": 5, "unit_price": "2.60", "currency_id": 6, "agreed_delivery_date": 'Zoë "q" \\ \t 😀',
        "agreed_payment_date": None, "agreed_delivery_location_id": 8,
    })
    assert rows[0] == expected
    assert '"design_id": null' in rows[1] and '"unit_price": null' in rows[1]
    PK.write_packets(PK.packet_rows(so, "sales_order"), scratch)
    good, bad = PK.read_packets(spark, scratch, "sales_order")
    assert bad.count() == 0
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, so.collect()))
