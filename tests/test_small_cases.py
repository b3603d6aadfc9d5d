"""Small made-up cases with results worked out by hand."""

import datetime as dt

from facturaflow.operators import relational as R
from facturaflow.plans import billing, report, submit


def test_a_certificate_without_a_real_end_is_listed_up_to_the_last_invoice(spark):
    day = lambda *d: dt.datetime(*d)
    invoices = spark.createDataFrame([("A", day(2026, 1, 5)), ("A", day(2026, 3, 5)), ("B", day(2026, 3, 5))],
                                     "company_id string, created_at timestamp_ntz")
    certificates = spark.createDataFrame([("A", day(2026, 2, 1), day(9999, 12, 31)), ("B", day(2027, 1, 1), None)],
                                         "company_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r.company_id: r.uncovered_invoices for r in report.uncertified_issuers(invoices, certificates).collect()}
    assert got == {"A": 1, "B": 1}


def test_groups_without_keys_are_counted_as_empty(spark):
    rows = [(1, None), (2, ""), (2, ""), (2, "k"), (2, None)]
    invoices = spark.createDataFrame([(t, k, dt.datetime(2026, 1, 5)) for t, k in rows],
                                     "tenant_id int, cufe string, created_at timestamp_ntz")
    assert {r.tenant_id: r.distinct_keys for r in report.approx_distinct_keys(invoices).collect()} == {1: 0, 2: 2}


def test_items_with_texts_that_are_no_numbers_are_left_out(spark):
    lines = ', '.join(f'{{"dDescProd": "tea", "dCantCodInt": "2", "dPrUnit": {p}}}' for p in ('"NaN"', '"5d"', '"1.5"', '3', '"Infinity"'))
    row = ("1", "k", "A", dt.datetime(2026, 1, 5), True, "0920", f'{{"gItem": [{lines}]}}')
    invoices = spark.createDataFrame([row], "invoice_id string, cufe string, company_id string, created_at timestamp_ntz, "
                                            "active boolean, response_code string, payload string")
    assert [tuple(r)[2:] for r in billing.item_sales_by_month(invoices).collect()] == [("tea", 2, 4.0, 9.0)]


def test_text_after_an_answer_makes_it_malformed(spark):
    bodies = ['{"Data": null}', '{"Data": null} oops', '{"Data": null}, 1', '{"Data": null, "Data": null} ', "", None]
    answers = spark.createDataFrame([(i, "submission", b) for i, b in enumerate(bodies)],
                                    "response_id long, request_kind string, body string")
    got = {r.response_id: r.outcome for r in submit.classify_submissions(answers).collect()}
    assert got == {0: "error", 1: "malformed", 2: "malformed", 3: "error", 4: "malformed", 5: "malformed"}


def test_a_repeated_change_sets_a_row_once(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 5), ("b", 7), ("c", 9), ("a", None)], "k string, v int")
    got = sorted(R.update_by_key(target, changes, "k", ["v"]).collect(), key=str)
    assert [tuple(r) for r in got] == [("a", None), ("b", 7), ("b", 7)]
