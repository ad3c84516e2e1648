"""The hand-sized shop: expected lines and the sync run sequence."""

import datetime as dt
from decimal import Decimal

import pytest

from golden_shop import EXPECTED_LINES, shop
from ledgerline.plans.conform import conform_order_lines
from ledgerline.plans.extract import extract_order_lines
from ledgerline.session import fresh_database_name, fresh_folder
from ledgerline.sinks.blocks import store_lines
from ledgerline.sinks.tables import ensure_database


def _dec(text):
    return None if text is None else Decimal(text)


def _key(row):
    return tuple((v is None, v) for v in row)


def test_golden_lines(spark):
    lines = conform_order_lines(extract_order_lines(shop(spark), "2021-11-01", "2021-12-01"), "EN",
                                dt.datetime(2021, 12, 1, 12))
    got = [(r.order_id, r.order_item_id, r.purchase_status, r.order_total, r.order_shipping, r._product_id,
            r._variation_id, r._qty, r.product_categories) for r in lines.collect()]
    want = [(*r[:3], _dec(r[3]), _dec(r[4]), *r[5:]) for r in EXPECTED_LINES]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    paid = {r.order_id: r.paid_date for r in lines.collect()}
    assert paid[1] == dt.datetime(2021, 11, 1, 0, 5)


@pytest.fixture()
def warehouse(spark):
    database = fresh_database_name("golden")
    folder = fresh_folder(spark, "golden")
    ensure_database(spark, database, folder)
    return database, folder


def _table(spark, database, env):
    return store_lines(spark, f"`{database}`.`order_lines_{env}`")
