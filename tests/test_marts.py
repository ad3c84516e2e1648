"""Star schema, lines without personal data, and erasure from a table in blocks."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import marts
from ledgerline.plans.maintenance import erase_customer, erased
from ledgerline.plans.quality import compact_lines
from ledgerline.session import fresh_database_name, fresh_folder
from ledgerline.sinks import blocks
from ledgerline.sinks.tables import ensure_database, qualified
from ledgerline.sources.tables import read_loaded_lines
from table_checks import data_dir, normalized

# Secrets made up for the tests.
SECRET, OTHER = "made-up secret", "another made-up secret"


def _email(text):
    return (text or "").strip(" ").lower() or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_schema_keeps_every_line_and_links_it(spark, folder, tmp_path):
    lines = compact_lines(read_loaded_lines(spark, data_dir(folder)))
    rows = {(r["_env"], r["order_id"], r["order_item_id"]): r for r in lines.collect()}
    tables = marts.build_star_schema(spark, lines, str(tmp_path / "star"))
    assert sorted(os.listdir(tmp_path / "star")) == sorted(tables)
    customers = {r["customer_key"]: r["email"] for r in tables["dim_customer"].collect()}
    products = {r["product_key"]: (r["_env"], r["_product_id"]) for r in tables["dim_product"].collect()}
    assert len(set(customers.values())) == len(customers) and len(set(products.values())) == len(products)
    facts = tables["fact_order_lines"].collect()
    assert len(facts) == len(rows)
    for fact in facts:
        row = rows[fact["_env"], fact["order_id"], fact["order_item_id"]]
        assert customers[fact["customer_key"]] == _email(row["_billing_email"])
        assert products[fact["product_key"]] == ((row["_env"], row["_product_id"]) if row["_product_id"] is not None else (None, None))
        assert fact["date_key"] == int(row["post_date"].strftime("%Y%m%d"))
        assert (fact["_qty"], fact["_line_total"]) == (row["_qty"], row["_line_total"])
    orders = {}
    for (env, order_id, item), row in rows.items():
        best = orders.get((env, order_id))
        if best is None or (row["_batched_at"], -item) > (best["_batched_at"], -best["order_item_id"]):
            orders[env, order_id] = row
    assert {(r["_env"], r["order_id"]): r["order_total"] for r in tables["fact_orders"].collect()} == {
        key: row["order_total"] for key, row in orders.items()}
    days = [r["day"] for r in tables["dim_date"].orderBy("day").collect()]
    assert (days[-1] - days[0]).days + 1 == len(days)

    missing = {**tables, "dim_customer": tables["dim_customer"].where(F.col("customer_key") != facts[0]["customer_key"])}
    doubled = {**tables, "dim_product": tables["dim_product"].unionByName(tables["dim_product"].limit(1))}
    for broken in (missing, doubled):
        with pytest.raises(marts.BrokenReference):
            marts.check_references(broken)


def test_no_file_of_the_table_holds_erased_data(spark):
    database, folder = fresh_database_name("erase"), fresh_folder(spark, "erase")
    ensure_database(spark, database, folder)
    name = qualified(database, "order_lines_EN")
    lines = read_loaded_lines(spark, data_dir("sf0.01")).where("_env = 'EN'")
    email = lines.where("_billing_email IS NOT NULL").orderBy("order_id").first()["_billing_email"]
    blocks.create_store_table(spark, name, f"{folder}/lines", block_size=500)
    blocks.append_lines(spark, name, lines)
    before = set(spark.table(name).inputFiles())
    retired = erase_customer(spark, name, f" {email.upper()} ")
    after = set(spark.table(name).inputFiles())
    assert after & before and retired and not {file.rsplit("/", 1)[0] for file in after} & set(retired)
    assert spark.read.parquet(*after).where(F.lower(F.trim("_billing_email")) == _email(email)).isEmpty()
    assert normalized(blocks.store_lines(spark, name).collect()) == normalized(erased(lines, email).collect())
    assert erase_customer(spark, name, "nobody@example.org") == []
