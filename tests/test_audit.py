"""Raw audits checked against brute force over the collected rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from kibble.jobs import audit, load
from kibble.schema import RAW_COLUMNS
from tests.helpers import raw_frame, row


def test_rejected_and_facts_cover_every_row(spark, small):
    raw = spark.read.parquet(f"{small}/sales_wide.parquet")
    rejected = audit.rejected_sales_rows(spark, small)
    facts = load.fact_sales(spark, small)
    assert rejected.count() + facts.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "no_customer", "no_seller", "no_product", "bad_quantity", "bad_total", "no_store"}


def test_duplicates_match_python_counter(spark, small):
    raw = [tuple(r) for r in spark.read.parquet(f"{small}/sales_wide.parquet").select(*RAW_COLUMNS).collect()]
    expected = {k: v for k, v in Counter(raw).items() if v > 1}
    got = {tuple(r[:50]): r.copies for r in audit.duplicate_raw_rows(spark, small).collect()}
    assert got == expected


def test_only_rows_that_may_be_copies_are_grouped_whole(spark, scratch):
    # The second and third row have the same texts in other columns, and so the same hash.
    records = [row(), row(store_state=None, store_phone="x"), row(store_state="x", store_phone=None), row(id="2", store_state=None), row(id="2", store_state=None), row(id="3")]
    raw_frame(spark, records).write.parquet(f"{scratch}/sales_wide.parquet")
    found = audit.duplicate_raw_rows(spark, scratch)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.id, r.store_state, r.copies) for r in found.collect()] == [("2", None, 2)]


def test_profile_matches_python(spark, small):
    raw = spark.read.parquet(f"{small}/sales_wide.parquet").select(*RAW_COLUMNS).collect()
    got = {r.column_name: r for r in audit.raw_column_profile(spark, small).collect()}
    assert len(got) == 50
    for i, c in enumerate(RAW_COLUMNS):
        values = [r[i] for r in raw]
        assert got[c].null_count == sum(v is None for v in values), c
        assert got[c].blank_count == sum(v == "" for v in values), c
        assert got[c].distinct_count == len({v for v in values if v is not None}), c


def test_conflicts_match_python(spark, small):
    raw = spark.read.parquet(f"{small}/sales_wide.parquet").collect()
    values = defaultdict(set)
    for r in raw:
        cid = r.sale_customer_id
        if cid is None or not cid.strip().lstrip("+-").isdigit():
            continue
        for c in [c for c in RAW_COLUMNS if c.startswith("customer_")]:
            values[(int(cid), c)].add(r[c])
    expected = {k: len(v) for k, v in values.items() if len(v) > 1}
    got = {(r.entity_id, r.column_name): r.value_count
           for r in audit.conflicting_entity_attributes(spark, small).where("entity = 'customer'").collect()}
    assert got == expected
