"""Visits, scores and rolling buyers, on the tables and on small hand-made purchases."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from sparkloom.operators import customers as C
from sparkloom.plans import customers as P
from sparkloom.sources.exchange import export_csv, find_schema, import_csv
from tests.conftest import assert_matches_sql, data_dir, duck_rows

START = datetime(2026, 1, 1, 20, tzinfo=timezone.utc)
PURCHASES = "trans_id long, cust_id long, total decimal(12,2), num_items int, description string, logged_at timestamp"


def bought(spark, *rows):
    """Purchases from (trans_id, cust_id, total, hours after the start)."""
    return spark.createDataFrame([(t, c, total, 1, "x", START + timedelta(hours=h)) for t, c, total, h in rows], PURCHASES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visits_match_sql(spark, scale):
    assert_matches_sql(P.customer_visits(spark, data_dir(scale)), P.CUSTOMER_VISITS_SQL, data_dir(scale))


def test_a_pause_of_exactly_the_gap_does_not_end_a_visit(spark):
    rows = bought(spark, (1, 7, None, 0), (2, 7, None, 6), (2, 7, None, 6), (3, 7, None, 12.001), (4, None, None, 0))
    got = {(r.visit_start, r.visit_end, r.num_trans, r.total_sum) for r in C.visits(rows).collect()}
    at = lambda h: (START + timedelta(hours=h)).replace(tzinfo=None)
    assert got == {(at(0), at(6), 2, 0), (at(12.001), at(12.001), 1, 0)}


def test_a_larger_gap_never_gives_more_visits(spark):
    rows = bought(spark, *[(n, n % 2, None, n * n / 3) for n in range(30)])
    counts = [C.visits(rows, timedelta(hours=h)).count() for h in (1, 3, 9, 27, 1000)]
    assert counts == sorted(counts, reverse=True) and counts[-1] == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rolling_buyers_are_near_the_exact_numbers(spark, scale):
    got = {(r.day, r.country_code): r.num_buyers_est for r in P.active_buyers_rolling(spark, data_dir(scale)).collect()}
    exact = {(day, code): float(n[1]) for day, code, n in duck_rows(P.ACTIVE_BUYERS_ROLLING_SQL, data_dir(scale))[1]}
    assert set(got) == set(exact)
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())


@pytest.mark.parametrize("days", [1, 2, 5])
def test_rolling_buyers_for_any_length(spark, days):
    purchases = [(n, n % 7, None, 24 * (n * n % 40)) for n in range(25)]
    shoppers = spark.createDataFrame([(c, None if c == 3 else c % 2) for c in range(6)], "cust_id long, country_code int")
    daily = C.daily_buyers(shoppers, bought(spark, *purchases))
    on = [(date(2026, 1, 1) + timedelta(days=h // 24), c) for _, c, _, h in purchases if c < 6]
    expected = {}
    for offset in range((max(on)[0] - min(on)[0]).days + 1):
        day = min(on)[0] + timedelta(days=offset)
        for d, c in on:
            if 0 <= (day - d).days < days:
                expected.setdefault((day, None if c == 3 else c % 2), set()).add(c)
    got = {(r.day, r.country_code): round(r.num_buyers_est) for r in C.rolling_buyers(daily, days).collect()}
    assert got == {key: len(found) for key, found in expected.items()}


def test_nothing_bought(spark):
    none = bought(spark, (1, None, None, 0))
    shoppers = spark.createDataFrame([], "cust_id long, country_code int")
    assert C.visits(none).count() == C.value_scores(none).count() == 0
    assert C.rolling_buyers(C.daily_buyers(shoppers, none)).count() == 0


def test_scores_follow_the_share_of_smaller_values(spark):
    # ten customers with 1, 1, 1, 1, 2, 2, 3, 4, 5 and 6 purchases
    numbers = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6]
    rows = [(100 * c + n, c, None, n) for c, times in enumerate(numbers) for n in range(times)]
    got = {r.cust_id: r.frequency for r in C.value_scores(bought(spark, *rows)).collect()}
    assert got == {c: 1 + 5 * sum(m < n for m in numbers) // 10 for c, n in enumerate(numbers)}


def test_types_are_found_from_the_files(spark, tmp_path):
    schema = "whole long, exact decimal(6,3), code string, at timestamp, mixed string, none string"
    rows = spark.createDataFrame([(1, None, "007", START, "12", None), (-20, Decimal(123), "12", None, "a,\nb", None)], schema)
    export_csv(rows, str(tmp_path / "files"))
    found = find_schema(spark, str(tmp_path / "files"), rows.columns)
    assert [f.dataType.simpleString() for f in found] == ["bigint", "decimal(6,3)", "string", "timestamp", "string", "string"]
    assert sorted(import_csv(spark, str(tmp_path / "files"), found).collect()) == sorted(rows.collect())
