"""Estimated distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

import os

import duckdb

from starloom.plans import jobs, reports


def exact(folder: str, sql: str) -> dict:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


def test_distinct_buyers_per_country(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    want = exact(folder, """
        WITH cur AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id
                     ORDER BY last_updated DESC, checked_at DESC, row_seq DESC) = 1),
             ad AS (SELECT * FROM address QUALIFY row_number() OVER (PARTITION BY address_id
                     ORDER BY checked_at DESC, row_seq DESC) = 1)
        SELECT ad.country, count(*) AS orders, count(DISTINCT cur.counterparty_id) AS buyers
        FROM cur JOIN ad ON cur.agreed_delivery_location_id = ad.address_id GROUP BY ad.country""")
    got = {(r["country"], r["orders"]): r["buyers"] for r in reports.approx_distinct_buyers_by_country(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_profile_counts_and_estimates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["table_name"], r["column_name"]): r for r in jobs.changelog_profile(spark, folder).collect()}
    for table, column in [("sales_order", "sales_order_id"), ("sales_order", "agreed_delivery_date"),
                          ("address", "country"), ("stage_log", "event_id"), ("txn", "purchase_order_id")]:
        want = exact(folder, f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}")
        (rows, nulls), distinct = next(iter(want.items()))
        r = got[(table, column)]
        assert (r["rows"], r["nulls"]) == (rows, nulls)
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct
