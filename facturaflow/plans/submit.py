"""Submission jobs: resend documents, credit notes, receipts, e-mails, queue releases,
taxpayer checks and API-key checks.

Every job is *request table -> response table -> classification*. The response table
is either the output of :func:`facturaflow.operators.remote.post_requests` written to
storage, or a table of recorded service answers (``service_responses``); in both cases
the answer to a request is the latest one per ``(request_kind, request_key)``, and all
business rules run as Catalyst expressions over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.session import scratch_path
from facturaflow.sources.tables import Tables, write_back

NOTE_STATE_PROCESSED = "SI"
NOTE_STATE_QUEUED = "Quizas ten FE"
NOTE_STATE_PENDING = "NO"
NOTE_ONCE_PENDING, NOTE_ONCE_DONE = "0", "1"


def answers(responses: DataFrame, kind: str) -> DataFrame:
    """Latest answer per request key of one kind: ``request_key, status, body, response_id``."""
    return (R.latest_answers(responses, kind)
            .select("request_key", "status", "body", "response_id"))


def _answer_for(df: DataFrame, responses: DataFrame, kind: str, key, body: bool = True) -> DataFrame:
    """Left join each row to the latest answer whose request key equals ``key``.

    Without ``body`` the answers' texts are not read, let alone shuffled."""
    if not body:
        responses = responses.withColumn("body", F.lit(None).cast("string"))
    a = answers(responses, kind).select(
        F.col("request_key").alias("_rk"), F.col("status").alias("answer_status"),
        F.col("body").alias("answer_body"), F.col("response_id").alias("answer_id"))
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn("_key", k).join(a, F.col("_key") == F.col("_rk"), "left").drop(
        "_key", "_rk")


# ---------------------------------------------------------------- answer classification

def classify_submissions(responses: DataFrame) -> DataFrame:
    """Outcome, code, message and returned key of every submission answer."""
    f = docs.submission_fields("body")
    return (responses.filter(F.col("request_kind") == "submission")
            .select("response_id", *[v.alias(k) for k, v in f.items()]))


def extract_errors(responses: DataFrame) -> DataFrame:
    """Code and message of submission answers whose ``Data`` is null."""
    code, message = docs.error_fields("body")
    outcome = docs.submission_outcome(docs.parse("body"))
    return (responses.filter(F.col("request_kind") == "submission")
            .filter(outcome == docs.ERROR)
            .select("response_id", code.alias("code"), message.alias("message")))


def serialize_responses(responses: DataFrame) -> DataFrame:
    """Text to store per JSON submission answer."""
    return (responses.filter(F.col("request_kind") == "submission")
            .filter(docs.parse("body").isNotNull())
            .select("response_id", docs.stored_response("body").alias("stored")))


def classify_acks(responses: DataFrame) -> DataFrame:
    """Success flag of every receipt, e-mail, queue and key-check answer."""
    return (responses.filter(F.col("request_kind").isin("receipt", "email", "queue",
                                                        "key_check"))
            .select("response_id", "request_kind",
                    docs.ack_ok("request_kind", "status", "body").alias("ok")))


def explode_taxpayer_results(responses: DataFrame) -> DataFrame:
    """One row per result of every successful taxpayer answer."""
    ok = responses.filter((F.col("request_kind") == "taxpayer") & (F.col("status") == 200))
    return _taxpayer_rows(ok.select("response_id", "body"))


def _taxpayer_rows(df: DataFrame) -> DataFrame:
    rows = df.select(*[c for c in df.columns if c != "body"],
                     F.explode(docs.taxpayer_results("body")).alias("_r"))
    fields = [F.col("_r.gResRucDV")[f].alias(f) for f in docs.TAXPAYER_FIELDS]
    return rows.select(*[c for c in df.columns if c != "body"], *fields,
                       F.col("_r.gResRucDV.gResProc.dCodRes").alias("dCodRes"),
                       F.col("_r.gResRucDV.gResProc.dMsgRes").alias("dMsgRes"))


def classify_taxpayers(results: DataFrame) -> DataFrame:
    """Route each result: affiliated keeps all fields; not affiliated blanks four of
    them; any other code stays pending."""
    route = docs.taxpayer_route("dCodRes")
    cols = []
    for c in results.columns:
        if c in docs.BLANKED_WHEN_NOT_AFFILIATED:
            cols.append(F.when(route == "not_affiliated", F.lit("")).otherwise(F.col(c))
                        .alias(c))
        else:
            cols.append(F.col(c))
    return results.select(route.alias("route"), *cols)


# ---------------------------------------------------------------- taxpayers

def pack_taxpayer_batches(taxpayers: DataFrame, size: int = 1, company_code: str = "0001"
                          ) -> DataFrame:
    """One request body per fixed-size batch of taxpayer numbers, in number order.

    A batch holds at most ``size`` rows, so the per-batch collection is bounded."""
    numbered = R.assign_batches(taxpayers, size, ["dRuc", "_tiebreak"])
    grouped = numbered.groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct("position", "dRuc", "dTipoRuc"))).alias("_rows"))
    items = F.transform(F.col("_rows"), lambda r: F.struct(r["dRuc"].alias("dRuc"),
                                                           r["dTipoRuc"].alias("dTipoRuc")))
    body = docs.to_json_body(
        F.lit(company_code).alias("gCompanyCode"),
        F.struct(F.struct(items.alias("gRucDV")).alias("rRucDV")).alias("xRucDV"))
    return grouped.select("batch", F.size("_rows").cast("bigint").alias("rows"),
                          body.alias("body"))


def taxpayer_file(companies: DataFrame) -> DataFrame:
    """Taxpayer rows ``(dRuc, dTipoRuc)`` of the companies, with a unique tie-breaker."""
    return companies.select(F.col("ruc").alias("dRuc"), F.col("ruc_type").alias("dTipoRuc"),
                            F.col("company_id").alias("_tiebreak"))


LEDGER_COLUMNS = ["dRuc", "route", "dTipoRuc", "dNomb", "dDV", "iAfilFE", "dTipoRec",
                  "dCodRes", "dMsgRes"]


def validate_taxpayers(taxpayers: DataFrame, responses: DataFrame,
                       done: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Affiliated / not-affiliated ledger rows and the numbers still pending.

    Numbers already in a ledger (``done``, by ``dRuc`` verbatim) are skipped. The answer
    is the latest taxpayer answer for the number; only status-200 answers with a result
    count. Returns ``(ledger_rows, pending)``.
    """
    todo = taxpayers.filter(F.col("dRuc").isNotNull())
    if done is not None:
        todo = R.skip_done(todo, done.select("dRuc"), "dRuc")
    with_answer = _answer_for(todo.select(F.col("dRuc").alias("_number")), responses,
                              "taxpayer", "_number")
    ok = with_answer.filter(F.col("answer_status") == 200).select(
        "_number", F.col("answer_body").alias("body"))
    routed = classify_taxpayers(_taxpayer_rows(ok))
    ledger = routed.filter(F.col("route") != "pending").select(*LEDGER_COLUMNS)
    answered = routed.filter(F.col("route") != "pending").select(
        F.col("_number").alias("dRuc")).distinct()
    pending = R.skip_done(todo.select("dRuc", "dTipoRuc"), answered, "dRuc")
    return ledger, pending


TAXPAYER_LEDGER_SCHEMA = ", ".join(f"{c} string" for c in LEDGER_COLUMNS if c != "route")


def run_taxpayer_file(spark: SparkSession, taxpayers: DataFrame, responses: DataFrame,
                      ledger_path: str) -> DataFrame:
    """Validate the numbers not yet in a ledger and append the results to
    ``<ledger_path>/route=affiliated|not_affiliated`` (CSV with a header) in one pass.
    Returns the numbers still pending, to report and retry."""
    from pyspark.errors import AnalysisException

    from facturaflow.sources import files
    try:
        done = files.read_ledger(spark, ledger_path, TAXPAYER_LEDGER_SCHEMA, sep=",").select(
            "dRuc")
    except AnalysisException:
        done = spark.createDataFrame([], "dRuc string")
    ledger, pending = validate_taxpayers(taxpayers, responses, done)
    files.write_csv(ledger, ledger_path, mode="append", sep=",", partition_by=["route"])
    return pending


# ---------------------------------------------------------------- resubmission

def resubmit_requests(invoices: DataFrame, company_id: str, year: int, month: int
                      ) -> DataFrame:
    """One stored payload per key for a company's active rejected ('0141') invoices of
    a month, the lowest invoice id winning; the payload text is sent unchanged."""
    rows = (R.filter_month(R.filter_state(invoices, codes=[docs.CODE_UNEXPECTED_ENVIRONMENT],
                                          company_id=company_id), year, month)
            .filter(F.col("cufe").isNotNull())
            .select("cufe", "invoice_id", "company_id", "created_at", "payload"))
    return R.dedupe_by_key(rows, "cufe", ["invoice_id"])


def classify_answers(df: DataFrame, body: str = "answer_body",
                     answered: str = "answer_id") -> DataFrame:
    """Adds outcome (``missing`` without an answer), code, message and returned key."""
    f = docs.submission_fields(body)
    code, message = docs.error_fields(body)
    classified = f["outcome"].isin(docs.PROCESSED, docs.QUEUED, docs.UNKNOWN_CODE)
    return (df.withColumn("outcome", F.when(F.col(answered).isNull(), F.lit("missing"))
                          .otherwise(f["outcome"]))
            .withColumn("code", F.when(classified, f["code"]).otherwise(code))
            .withColumn("message", F.when(classified, f["message"]).otherwise(message))
            .withColumn("returned_cufe", f["returned_cufe"]))


def resubmit_rejected(invoices: DataFrame, responses: DataFrame, company_id: str,
                      year: int, month: int) -> DataFrame:
    """Outcome of resending each selected payload; invoices are not changed."""
    reqs = resubmit_requests(invoices, company_id, year, month)
    out = classify_answers(_answer_for(reqs, responses, "submission", "cufe"))
    return out.select("invoice_id", "cufe", "outcome", "code", "message", "returned_cufe")


# ---------------------------------------------------------------- credit notes

def submit_credit_notes(notes: DataFrame, responses: DataFrame) -> DataFrame:
    """New state and stored response of notes in state exactly ``NO``.

    Processed -> ``SI``, queued -> ``Quizas ten FE``, another code -> ``NO``; each stores
    the answer's protocol block (or its errors). Any other outcome changes nothing."""
    pending = (notes.filter(F.col("state") == NOTE_STATE_PENDING)
               .select("note_id", "cufe").dropDuplicates(["note_id"]))
    out = _answer_for(pending, responses, "submission", "cufe")
    outcome = docs.submission_outcome(docs.parse("answer_body"))
    state = (F.when(outcome == docs.PROCESSED, F.lit(NOTE_STATE_PROCESSED))
             .when(outcome == docs.QUEUED, F.lit(NOTE_STATE_QUEUED))
             .when(outcome == docs.UNKNOWN_CODE, F.lit(NOTE_STATE_PENDING)))
    return (out.withColumn("state", state).filter(F.col("state").isNotNull())
            .select("note_id", "cufe", "state",
                    docs.stored_response("answer_body").alias("response")))


def submit_credit_notes_once(notes: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct pending ``(cufe, payload)`` requests of notes in state ``0``; any
    classified answer, errors included, marks them ``1`` with the stored response."""
    pending = R.distinct_rows(notes.filter(F.col("state") == NOTE_ONCE_PENDING),
                              ["cufe", "payload"])
    out = _answer_for(pending, responses, "submission", "cufe")
    outcome = docs.submission_outcome(docs.parse("answer_body"))
    done = outcome.isin(docs.PROCESSED, docs.QUEUED, docs.UNKNOWN_CODE, docs.ERROR)
    return (out.filter(done)
            .select("cufe", "payload", F.lit(NOTE_ONCE_DONE).alias("state"),
                    docs.stored_response("answer_body").alias("response")))


def apply_note_changes(notes: DataFrame, changes: DataFrame, key: str = "note_id"
                       ) -> DataFrame:
    """New credit-note snapshot with ``state`` and ``response`` set by ``key``."""
    ch = changes.select(key, "state", "response").dropDuplicates([key])
    return R.update_by_key(notes, ch, key, ["state", "response"])


# ---------------------------------------------------------------- receipts, e-mail, queue

def request_receipts(invoices: DataFrame, companies: DataFrame, responses: DataFrame
                     ) -> DataFrame:
    """Receipt requests for active processed invoices missing both receipt and
    notification, and whether the service acknowledged each."""
    rows = (R.join_company(R.filter_missing_receipt(invoices)
                           .filter(F.col("cufe").isNotNull())
                           .select("invoice_id", "company_id", "cufe"), companies))
    reqs = rows.withColumn("request", docs.receipt_request("company_code", "cufe"))
    out = _answer_for(reqs, responses, "receipt", K.prefixed_key("cufe"), body=False)
    ack = F.when(F.col("answer_id").isNotNull(),
                 F.coalesce(F.col("answer_status") == 200, F.lit(False)))
    return out.select("invoice_id", "company_code", "request", ack.alias("acknowledged"))


def resend_emails(keys: DataFrame, invoices: DataFrame, responses: DataFrame,
                  key: str = "cufe") -> DataFrame:
    """E-mail resend requests for listed active processed invoices, each used once,
    keeping only the first ``Email`` channel, and whether each was acknowledged."""
    listed = keys.filter(F.col(key).isNotNull()).select(K.bare_key(key).alias("cufe"))
    rows = (R.filter_state(invoices, codes=[docs.CODE_PROCESSED])
            .join(listed, "cufe", "left_semi")
            .select("invoice_id", "cufe",
                    docs.payload_company_code("payload").alias("company_code"),
                    docs.email_channels("payload").alias("channels")))
    reqs = rows.withColumn("request", docs.email_request("invoice_id", "company_code",
                                                         "channels"))
    out = _answer_for(reqs, responses, "email", "cufe", body=False)
    ack = F.when(F.col("answer_id").isNotNull(),
                 F.coalesce(F.col("answer_status") == 200, F.lit(False)))
    return out.select("invoice_id", "company_code", "channels", "request",
                      ack.alias("acknowledged"))


def release_queue(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """Queue-release requests for active invoices in queue state 3 and whether each
    was released; invoices are not changed."""
    rows = (R.filter_state(invoices, queue_state=3).filter(F.col("cufe").isNotNull())
            .select("invoice_id", "cufe", "tenant_id"))
    reqs = rows.withColumn("request", docs.queue_request("cufe", "tenant_id"))
    out = _answer_for(reqs, responses, "queue", "cufe")
    released = F.when(F.col("answer_id").isNotNull(),
                      docs.ack_ok(F.lit("queue"), "answer_status", "answer_body"))
    return out.select("invoice_id", "cufe", "tenant_id", "request",
                      released.alias("released"))


# ---------------------------------------------------------------- API keys and tenants

def first_valid_key(api_keys: DataFrame, responses: DataFrame,
                    tenants: DataFrame | None = None) -> DataFrame:
    """Lowest accepted active API key per tenant, with that key's answer."""
    keys = api_keys.filter(F.col("active") == F.lit(True))
    if tenants is not None:
        keys = keys.join(tenants.select("tenant_id"), "tenant_id", "left_semi")
    checked = _answer_for(keys.select("tenant_id", "key_id"), responses, "key_check",
                          F.col("key_id").cast("string"))
    accepted = (F.col("answer_id").isNotNull()
                & docs.ack_ok(F.lit("key_check"), "answer_status", "answer_body"))
    return R.first_valid(checked, "tenant_id", accepted, ["key_id"]).select(
        "tenant_id", "key_id", "answer_body")


def resolve_tenant_sources(tenants: DataFrame, api_keys: DataFrame, responses: DataFrame
                           ) -> DataFrame:
    """Each tenant's data source and catalog from its first accepted key's answer.
    The key text itself is never carried into the result."""
    first = first_valid_key(api_keys.drop("api_key"), responses, tenants)
    v = docs.parse("answer_body")
    return first.select("tenant_id", "key_id",
                        F.try_variant_get(v, "$.Data.DataSource", "string").alias("data_source"),
                        F.try_variant_get(v, "$.Data.InitialCatalog", "string").alias("catalog"))


def build_requests(invoices: DataFrame, companies: DataFrame, api_keys: DataFrame
                   ) -> DataFrame:
    """Request bodies of every kind as ``(kind, source_id, body)``."""
    processed = R.filter_state(invoices, codes=[docs.CODE_PROCESSED])
    receipt = R.join_company(processed.select("invoice_id", "company_id", "cufe"),
                             companies).select(
        F.lit("receipt").alias("kind"), F.col("invoice_id").alias("source_id"),
        docs.receipt_request("company_code", "cufe").alias("body"))
    queue = R.filter_state(invoices, queue_state=3).select(
        F.lit("queue").alias("kind"), F.col("invoice_id").alias("source_id"),
        docs.queue_request("cufe", "tenant_id").alias("body"))
    email = processed.select(
        F.lit("email").alias("kind"), F.col("invoice_id").alias("source_id"),
        docs.email_request("invoice_id", docs.payload_company_code("payload"),
                           docs.email_channels("payload")).alias("body"))
    key_check = api_keys.filter(F.col("active") == F.lit(True)).select(
        F.lit("key_check").alias("kind"), F.col("key_id").cast("string").alias("source_id"),
        docs.key_check_request("api_key").alias("body"))
    stored = R.filter_state(invoices, codes=[docs.CODE_UNEXPECTED_ENVIRONMENT]).select(
        F.lit("stored").alias("kind"), F.col("invoice_id").alias("source_id"),
        F.col("payload").alias("body"))
    return R.union_all([receipt, queue, email, key_check, stored])


# ---------------------------------------------------------------- delivery

def due_requests(invoices: DataFrame, companies: DataFrame, responses: DataFrame) -> DataFrame:
    """Receipt, queue-release and resubmission requests without a successful answer.

    One row per kind and key with the ``body`` to send, which the lowest invoice id
    supplies, how many ``invoices`` share it and how many ``earlier_answers`` there are.
    """
    keyed = R.filter_state(invoices).filter("cufe is not null and cufe <> ''")
    kind = lambda df, name, key, body: df.select(
        F.lit(name).alias("request_kind"), key.alias("request_key"), "invoice_id", body.alias("body"))
    receipts = R.join_company(R.filter_missing_receipt(keyed).select("invoice_id", "company_id", "cufe"),
                              companies)
    rows = R.union_all([
        kind(receipts, "receipt", K.prefixed_key("cufe"), docs.receipt_request("company_code", "cufe")),
        kind(keyed.filter("queue_state = 3"), "queue", F.col("cufe"), docs.queue_request("cufe", "tenant_id")),
        kind(keyed.filter(F.col("response_code") == docs.CODE_UNEXPECTED_ENVIRONMENT), "submission",
             F.col("cufe"), F.col("payload"))])
    asked = rows.groupBy("request_kind", "request_key").agg(
        F.min("invoice_id").alias("invoice_id"), F.count(F.lit(1)).alias("invoices"),
        F.min_by("body", "invoice_id").alias("body"))
    code = docs.json_field(docs.parse("body"), "$.Data[0].gResProc.dCodRes", "string")
    success = (F.when(F.col("request_kind") == "submission", code.isin(docs.CODE_PROCESSED, docs.CODE_QUEUED))
               .otherwise(docs.ack_ok("request_kind", "status", "body")))
    answers = (responses.filter(F.col("request_kind").isin("receipt", "queue", "submission"))
               .select("request_kind", "request_key", "received_at", "response_id",
                       F.coalesce(success, F.lit(False)).alias("success"))
               .groupBy("request_kind", "request_key")
               .agg(F.max_by("success", F.struct("received_at", "response_id")).alias("settled"),
                    F.count(F.lit(1)).alias("earlier_answers")))
    return (asked.join(answers, ["request_kind", "request_key"], "left")
            .filter(~F.coalesce("settled", F.lit(False)))
            .select("request_kind", "request_key", "invoice_id", "invoices",
                    F.coalesce("earlier_answers", F.lit(0)).alias("earlier_answers"), "body"))


# ---------------------------------------------------------------- queries over a folder

def due_requests_query(spark: SparkSession, root: str) -> DataFrame:
    """The requests that the next delivery sends."""
    t = Tables(spark, root)
    return due_requests(t.invoices, t.companies, t.service_responses).drop("body")


RESUBMIT_COMPANY = "CO-0000000001"
RESUBMIT_YEAR, RESUBMIT_MONTH = 2025, 6


def classify_submissions_query(spark: SparkSession, root: str) -> DataFrame:
    return classify_submissions(Tables(spark, root).service_responses)


def extract_errors_query(spark: SparkSession, root: str) -> DataFrame:
    return extract_errors(Tables(spark, root).service_responses)


def serialize_responses_query(spark: SparkSession, root: str) -> DataFrame:
    return serialize_responses(Tables(spark, root).service_responses)


def classify_acks_query(spark: SparkSession, root: str) -> DataFrame:
    return classify_acks(Tables(spark, root).service_responses)


def explode_taxpayer_results_query(spark: SparkSession, root: str) -> DataFrame:
    return explode_taxpayer_results(Tables(spark, root).service_responses)


def classify_taxpayers_query(spark: SparkSession, root: str) -> DataFrame:
    routed = classify_taxpayers(explode_taxpayer_results(Tables(spark, root).service_responses))
    return routed.select("response_id", "route", *docs.TAXPAYER_FIELDS, "dCodRes")


def pack_taxpayer_batches_query(spark: SparkSession, root: str, size: int = 1,
                                company_code: str = "0001") -> DataFrame:
    return pack_taxpayer_batches(taxpayer_file(Tables(spark, root).companies), size,
                                 company_code)


def resubmit_rejected_query(spark: SparkSession, root: str,
                            company_id: str = RESUBMIT_COMPANY, year: int = RESUBMIT_YEAR,
                            month: int = RESUBMIT_MONTH) -> DataFrame:
    t = Tables(spark, root)
    return resubmit_rejected(t.invoices, t.service_responses, company_id, year, month)


def submit_credit_notes_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Derive the notes' new states and write them back by note id."""
    t = Tables(spark, root)
    return write_back(t.credit_notes, submit_credit_notes(t.credit_notes, t.service_responses),
                      apply_note_changes, out)


def submit_credit_notes_once_query(spark: SparkSession, root: str, out: str | None = None
                                   ) -> DataFrame:
    """Mark every note of an answered key, and store the answer with it."""
    t = Tables(spark, root)
    return write_back(t.credit_notes, submit_credit_notes_once(t.credit_notes, t.service_responses),
                      lambda notes, changes: apply_note_changes(notes, changes, "cufe"), out)


def distinct_note_payloads_query(spark: SparkSession, root: str) -> DataFrame:
    notes = Tables(spark, root).credit_notes
    return R.distinct_rows(notes.filter(F.col("state") == NOTE_ONCE_PENDING),
                           ["cufe", "payload"])


def request_receipts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return request_receipts(t.invoices, t.companies, t.service_responses)


def resend_emails_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resend_emails(t.worklist.select("cufe"), t.invoices, t.service_responses).select(
        "invoice_id", "company_code", "channels", "acknowledged")


def release_queue_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return release_queue(t.invoices, t.service_responses).select(
        "invoice_id", "cufe", "tenant_id", "released")


def first_valid_key_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return first_valid_key(t.api_keys, t.service_responses).select("tenant_id", "key_id")


def resolve_tenant_sources_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_tenant_sources(t.tenants, t.api_keys, t.service_responses)


def build_requests_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_requests(t.invoices, t.companies, t.api_keys)


def select_email_channel_query(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).invoices.select(
        "invoice_id", docs.email_channels("payload").alias("channels"))


def last_write_wins_query(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_answers(Tables(spark, root).service_responses).select(
        "request_kind", "request_key", "response_id", "status", "body", "received_at")


def validate_taxpayers_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the companies' numbers into two ledgers under ``<out>/ledgers``; numbers
    without an answer are listed under ``<out>/pending``."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "taxpayers")
    pending = run_taxpayer_file(spark, taxpayer_file(t.companies), t.service_responses,
                                f"{out}/ledgers")
    pending.write.mode("overwrite").parquet(f"{out}/pending")
    return validate_taxpayers(taxpayer_file(t.companies), t.service_responses)[0]


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUE_REQUESTS_SQL = """
WITH keyed AS (SELECT * FROM invoices WHERE active AND cufe <> ''), asked AS (
  SELECT 'receipt' AS request_kind, 'FE' || cufe AS request_key, invoice_id FROM keyed
  WHERE response_code = '0920' AND receipt IS NULL AND notification IS NULL
    AND company_id IN (SELECT company_id FROM companies)
  UNION ALL SELECT 'queue', cufe, invoice_id FROM keyed WHERE queue_state = 3
  UNION ALL SELECT 'submission', cufe, invoice_id FROM keyed WHERE response_code = '0141'), answers AS (
  SELECT request_kind, request_key, status, CASE WHEN json_valid(body) THEN body END AS body,
         count(*) OVER (PARTITION BY request_kind, request_key) AS earlier_answers,
         row_number() OVER (PARTITION BY request_kind, request_key
                            ORDER BY received_at DESC, response_id DESC) AS n FROM service_responses)
SELECT request_kind, request_key, min(invoice_id) AS invoice_id, count(*) AS invoices,
       coalesce(any_value(earlier_answers), 0) AS earlier_answers
FROM asked LEFT JOIN (SELECT * FROM answers WHERE n = 1) USING (request_kind, request_key)
WHERE NOT coalesce(CASE request_kind
    WHEN 'receipt' THEN status = 200
    WHEN 'queue' THEN status = 200 AND CAST(json_extract(body, '$.proccesResul') AS VARCHAR) = 'true'
    ELSE json_extract_string(body, '$.Data[0].gResProc.dCodRes') IN ('0920', '0260') END, false)
GROUP BY request_kind, request_key"""

def latest_answers_sql(kind: str) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                  ORDER BY received_at DESC, response_id DESC) AS rn
                FROM service_responses WHERE request_kind = '{kind}') WHERE rn = 1)"""


def outcome_sql(b: str) -> str:
    """Submission outcome of the JSON text ``b``."""
    return f"""CASE WHEN {b} IS NULL OR NOT json_valid({b}) THEN 'malformed'
      WHEN json_type({b}, '$.Data') IS NULL THEN 'ignored'
      WHEN json_type({b}, '$.Data') = 'NULL' THEN 'error'
      WHEN json_type({b}, '$.Data[0]') IS NULL THEN 'malformed'
      WHEN json_type({b}, '$.Data[0].gResProc') IS NULL THEN 'no_result'
      WHEN json_extract_string({b}, '$.Data[0].gResProc.dCodRes') = '0920' THEN 'processed'
      WHEN json_extract_string({b}, '$.Data[0].gResProc.dCodRes') = '0260' THEN 'queued'
      ELSE 'unknown_code' END"""


def stored_sql(b: str) -> str:
    return f"""CASE WHEN {b} IS NULL OR NOT json_valid({b}) THEN NULL
      WHEN json_type({b}, '$.Data') = 'NULL' THEN CAST(json_extract({b}, '$.Errors') AS VARCHAR)
      WHEN json_type({b}, '$.Data[0]') IS NOT NULL
        THEN CAST(json_extract({b}, '$.Data[0].xProtFe') AS VARCHAR) END"""


CLASSIFY_SUBMISSIONS_SQL = f"""
SELECT response_id, outcome,
       CASE WHEN outcome IN ('processed', 'queued', 'unknown_code')
            THEN json_extract_string(body, '$.Data[0].gResProc.dCodRes') END AS code,
       CASE WHEN outcome IN ('processed', 'queued', 'unknown_code')
            THEN json_extract_string(body, '$.Data[0].gResProc.dMsgRes') END AS message,
       CASE WHEN json_valid(body)
            THEN json_extract_string(body, '$.Data[0].xProtFe[0].rProtFe.dCufe') END
         AS returned_cufe
FROM (SELECT *, {outcome_sql('body')} AS outcome FROM service_responses
      WHERE request_kind = 'submission')
"""

LAST_WRITE_WINS_SQL = """
SELECT request_kind, request_key, response_id, status, body, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_kind, request_key
                               ORDER BY received_at DESC, response_id DESC) AS rn
  FROM service_responses) WHERE rn = 1
"""

DISTINCT_NOTE_PAYLOADS_SQL = """
SELECT DISTINCT cufe, payload FROM credit_notes WHERE state = '0'
"""

SUBMIT_CREDIT_NOTES_SQL = f"""
WITH n AS (SELECT DISTINCT note_id, cufe FROM credit_notes WHERE state = 'NO'),
a AS {latest_answers_sql('submission')},
j AS (SELECT n.note_id, n.cufe, a.body, {outcome_sql('a.body')} AS outcome
      FROM n JOIN a ON a.request_key = n.cufe)
SELECT note_id, cufe,
       CASE outcome WHEN 'processed' THEN 'SI' WHEN 'queued' THEN 'Quizas ten FE'
                    ELSE 'NO' END AS state,
       {stored_sql('body')} AS response
FROM j WHERE outcome IN ('processed', 'queued', 'unknown_code')
"""

SUBMIT_CREDIT_NOTES_ONCE_SQL = f"""
WITH n AS (SELECT DISTINCT cufe, payload FROM credit_notes WHERE state = '0'),
a AS {latest_answers_sql('submission')},
j AS (SELECT n.cufe, n.payload, a.body, {outcome_sql('a.body')} AS outcome
      FROM n JOIN a ON a.request_key = n.cufe)
SELECT cufe, payload, '1' AS state, {stored_sql('body')} AS response
FROM j WHERE outcome IN ('processed', 'queued', 'unknown_code', 'error')
"""

RELEASE_QUEUE_SQL = f"""
WITH a AS {latest_answers_sql('queue')}
SELECT i.invoice_id, i.cufe, i.tenant_id,
       CASE WHEN a.response_id IS NULL THEN NULL
            WHEN a.status = 200 AND json_valid(a.body)
              THEN coalesce(json_type(a.body, '$.proccesResul') = 'BOOLEAN'
                            AND json_extract_string(a.body, '$.proccesResul') = 'true', false)
            ELSE false
       END AS released
FROM invoices i LEFT JOIN a ON a.request_key = i.cufe
WHERE i.active AND i.queue_state = 3 AND i.cufe IS NOT NULL
"""

REQUEST_RECEIPTS_ACK_SQL = f"""
WITH a AS {latest_answers_sql('receipt')}
SELECT i.invoice_id, c.company_code,
       CASE WHEN a.response_id IS NOT NULL THEN a.status = 200 END AS acknowledged
FROM invoices i JOIN companies c ON c.company_id = i.company_id
LEFT JOIN a ON a.request_key = 'FE' || i.cufe
WHERE i.active AND i.response_code = '0920' AND i.receipt IS NULL
  AND i.notification IS NULL AND i.cufe IS NOT NULL
"""

KEY_ACCEPTED_SQL = """CASE WHEN a.status = 200 AND json_valid(a.body)
       THEN coalesce(json_type(a.body, '$.Data') = 'OBJECT'
                     AND json_extract_string(a.body, '$.Status.Code') = '200', false)
       ELSE false END"""

FIRST_VALID_KEY_SQL = f"""
WITH a AS {latest_answers_sql('key_check')},
ok AS (SELECT k.tenant_id, k.key_id, a.body FROM api_keys k
       JOIN a ON a.request_key = CAST(k.key_id AS VARCHAR)
       WHERE k.active AND {KEY_ACCEPTED_SQL})
SELECT tenant_id, min(key_id) AS key_id FROM ok GROUP BY tenant_id
"""

RESOLVE_TENANT_SOURCES_SQL = f"""
WITH a AS {latest_answers_sql('key_check')},
ok AS (SELECT k.tenant_id, k.key_id, a.body,
              row_number() OVER (PARTITION BY k.tenant_id ORDER BY k.key_id) AS rn
       FROM api_keys k JOIN tenants t ON t.tenant_id = k.tenant_id
       JOIN a ON a.request_key = CAST(k.key_id AS VARCHAR)
       WHERE k.active AND {KEY_ACCEPTED_SQL})
SELECT tenant_id, key_id, json_extract_string(body, '$.Data.DataSource') AS data_source,
       json_extract_string(body, '$.Data.InitialCatalog') AS catalog
FROM ok WHERE rn = 1
"""

def error_code_sql(b: str) -> str:
    return f"""CASE WHEN NOT json_valid({b}) THEN NULL
      WHEN json_extract_string({b}, '$.Status.Code') = 'A400'
        THEN json_extract_string({b}, '$.Status.Message.dCodRes')
      WHEN json_type({b}, '$.Status') IS NOT NULL
        THEN coalesce(json_extract_string({b}, '$.Status.dCodRes'),
                      json_extract_string({b}, '$.Status.Code')) END"""


def error_message_sql(b: str) -> str:
    return f"""CASE WHEN NOT json_valid({b}) THEN NULL
      WHEN json_extract_string({b}, '$.Status.Code') = 'A400'
        THEN json_extract_string({b}, '$.Status.Message.dMsgRes')
      WHEN json_type({b}, '$.Status') IS NOT NULL
        THEN json_extract_string({b}, '$.Status.Message')
      WHEN json_type({b}, '$.Errors') IS NOT NULL
        THEN CAST(json_extract({b}, '$.Errors') AS VARCHAR) END"""


RESUBMIT_REJECTED_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cufe ORDER BY invoice_id)
                          AS rn FROM invoices
                          WHERE active AND response_code = '0141'
                            AND company_id = 'CO-0000000001' AND cufe IS NOT NULL
                            AND created_at >= TIMESTAMP '2025-06-01'
                            AND created_at < TIMESTAMP '2025-07-01') WHERE rn = 1),
a AS {latest_answers_sql('submission')},
j AS (SELECT r.invoice_id, r.cufe, a.response_id, a.body,
             CASE WHEN a.response_id IS NULL THEN 'missing' ELSE {outcome_sql('a.body')} END
               AS outcome
      FROM r LEFT JOIN a ON a.request_key = r.cufe)
SELECT invoice_id, cufe, outcome,
  CASE WHEN outcome IN ('processed', 'queued', 'unknown_code')
       THEN json_extract_string(body, '$.Data[0].gResProc.dCodRes')
       WHEN body IS NOT NULL THEN {error_code_sql('body')} END AS code,
  CASE WHEN outcome IN ('processed', 'queued', 'unknown_code')
       THEN json_extract_string(body, '$.Data[0].gResProc.dMsgRes')
       WHEN body IS NOT NULL THEN {error_message_sql('body')} END AS message,
  CASE WHEN body IS NOT NULL AND json_valid(body)
       THEN json_extract_string(body, '$.Data[0].xProtFe[0].rProtFe.dCufe') END AS returned_cufe
FROM j
"""

EXTRACT_ERRORS_SQL = f"""
SELECT response_id, {error_code_sql('body')} AS code, {error_message_sql('body')} AS message
FROM service_responses
WHERE request_kind = 'submission' AND ({outcome_sql('body')}) = 'error'
"""

CLASSIFY_ACKS_SQL = f"""
SELECT response_id, request_kind,
  CASE request_kind
    WHEN 'queue' THEN CASE WHEN status = 200 AND json_valid(body)
      THEN coalesce(json_type(body, '$.proccesResul') = 'BOOLEAN'
                    AND json_extract_string(body, '$.proccesResul') = 'true', false)
      ELSE false END
    WHEN 'key_check' THEN CASE WHEN status = 200 AND json_valid(body)
      THEN coalesce(json_type(body, '$.Data') = 'OBJECT'
                    AND json_extract_string(body, '$.Status.Code') = '200', false)
      ELSE false END
    ELSE status = 200 END AS ok
FROM service_responses WHERE request_kind IN ('receipt', 'email', 'queue', 'key_check')
"""


# ---------------------------------------------------------------- audits of the submission data

PICKED_UP_STATES = {NOTE_STATE_PENDING: "pending", NOTE_ONCE_PENDING: "pending",
                    NOTE_STATE_PROCESSED: "done", NOTE_STATE_QUEUED: "done",
                    NOTE_ONCE_DONE: "done"}


def note_state_audit(notes: DataFrame) -> DataFrame:
    """Credit notes per stored state text: rows, distinct notes and distinct keys, and
    whether a submission job picks the state up (``pending``), has settled it
    (``done``), or never looks at it (``dirty``: other spellings, padding, NULL)."""
    kind = F.lit("dirty")
    for state, label in PICKED_UP_STATES.items():
        kind = F.when(F.col("state") == state, F.lit(label)).otherwise(kind)
    return (notes.groupBy("state").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("note_id").alias("notes"),
                                       F.count_distinct("cufe").alias("keys"))
            .withColumn("handling", kind))


def response_retry_report(responses: DataFrame) -> DataFrame:
    """Per request kind: requests answered, requests answered more than once, and how
    many of those ended with a different status or success than the first answer."""
    order = F.struct("received_at", "response_id")
    ok = (F.col("status") == 200)
    per_request = responses.groupBy("request_kind", "request_key").agg(
        F.count(F.lit(1)).alias("_answers"),
        F.min_by(F.struct(F.col("status"), ok.alias("ok")), order).alias("_first"),
        F.max_by(F.struct(F.col("status"), ok.alias("ok")), order).alias("_last"))
    retried = F.col("_answers") > 1
    return per_request.groupBy("request_kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(retried).alias("retried"),
        F.count_if(retried & (F.col("_first.status") != F.col("_last.status")))
        .alias("status_changed"),
        F.count_if(retried & ~F.col("_first.ok") & F.col("_last.ok")).alias("recovered"),
        F.max("_answers").alias("max_answers"))


def note_state_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return note_state_audit(Tables(spark, root).credit_notes)


def response_retry_report_query(spark: SparkSession, root: str) -> DataFrame:
    return response_retry_report(Tables(spark, root).service_responses)


NOTE_STATE_AUDIT_SQL = """
SELECT state, count(*) AS rows, count(DISTINCT note_id) AS notes, count(DISTINCT cufe) AS keys,
       CASE WHEN state IN ('NO', '0') THEN 'pending'
            WHEN state IN ('SI', 'Quizas ten FE', '1') THEN 'done' ELSE 'dirty' END AS handling
FROM credit_notes GROUP BY state
"""

RESPONSE_RETRY_REPORT_SQL = """
WITH r AS (SELECT request_kind, request_key, count(*) AS answers,
             arg_min(status, (received_at, response_id)) AS first_status,
             arg_max(status, (received_at, response_id)) AS last_status
           FROM service_responses GROUP BY request_kind, request_key)
SELECT request_kind, count(*) AS requests, count(*) FILTER (WHERE answers > 1) AS retried,
       count(*) FILTER (WHERE answers > 1 AND first_status <> last_status) AS status_changed,
       count(*) FILTER (WHERE answers > 1 AND first_status <> 200 AND last_status = 200)
         AS recovered,
       max(answers) AS max_answers
FROM r GROUP BY request_kind
"""

SERIALIZE_RESPONSES_SQL = f"""
SELECT response_id, {stored_sql('body')} AS stored FROM service_responses
WHERE request_kind = 'submission' AND body IS NOT NULL AND json_valid(body)
"""

def email_channels_sql(p: str) -> str:
    """Channels of the payload ``p``: the first 'Email' entry alone, else the whole list."""
    ch = (f"(CASE WHEN json_valid({p}) AND json_type({p}, '$.gExtra.gNotification.dChannels')"
          f" = 'ARRAY' THEN json_extract({p}, '$.gExtra.gNotification.dChannels') END)")
    emails = (f"list_filter(json_extract({ch}, '$[*]'), "
              f"lambda x: json_extract_string(x, '$.dChannelName') = 'Email')")
    return (f"CASE WHEN {ch} IS NULL THEN NULL "
            f"WHEN len({emails}) > 0 THEN '[' || CAST({emails}[1] AS VARCHAR) || ']' "
            f"ELSE CAST({ch} AS VARCHAR) END")


def company_code_sql(p: str) -> str:
    return f"CASE WHEN json_valid({p}) THEN json_extract_string({p}, '$.gExtra.gCompanyCode') END"


def email_request_sql(invoice_id: str, company_code: str, channels: str) -> str:
    """E-mail resend body with all four attachments requested."""
    return f"""json_object('data', json_object(
  'ElectronicInvoiceId', {invoice_id},
  'gExtra', json_object('gCompanyCode', {company_code},
    'gNotification', json_object(
      'dAttachments', json_object('dResponseAuthXML', true, 'dResponseXML', true,
                                  'dCFe', true, 'dCAFE', true),
      'dChannels', json({channels})))))"""


SELECT_EMAIL_CHANNEL_SQL = f"""
SELECT invoice_id, {email_channels_sql('payload')} AS channels FROM invoices
"""

def taxpayer_results_sql(answers: str, extra: str = "") -> str:
    """One row per result of the status-200 JSON answers in ``answers``, with the result
    fields as text and ``extra`` columns of the answer."""
    fields = ", ".join(f"json_extract_string(g, '$.gResRucDV.{f}') AS {f}"
                       for f in ("dRuc", "dTipoRuc", "dNomb", "dDV", "iAfilFE", "dTipoRec"))
    return f"""(SELECT {extra} {fields},
       json_extract_string(g, '$.gResRucDV.gResProc.dCodRes') AS dCodRes,
       json_extract_string(g, '$.gResRucDV.gResProc.dMsgRes') AS dMsgRes
FROM (SELECT *, unnest(json_extract(body, '$.Data[*].xResRucDV.rResRucDV[*]')) AS g
      FROM (SELECT * FROM {answers} WHERE status = 200 AND json_valid(body))))"""


def taxpayer_routes_sql(results: str, extra: str = "") -> str:
    """Results with their route; not affiliated results have four fields blanked."""
    def blank(f):
        return f"CASE WHEN dCodRes = '0723' THEN '' ELSE {f} END AS {f}"
    return f"""(SELECT {extra}
       CASE dCodRes WHEN '0724' THEN 'affiliated' WHEN '0723' THEN 'not_affiliated'
                    ELSE 'pending' END AS route,
       dRuc, {blank('dTipoRuc')}, {blank('dNomb')}, {blank('dDV')}, iAfilFE,
       {blank('dTipoRec')}, dCodRes, dMsgRes
FROM {results})"""


EXPLODE_TAXPAYER_RESULTS_SQL = (
    "SELECT * FROM " + taxpayer_results_sql(
        "(SELECT * FROM service_responses WHERE request_kind = 'taxpayer')", "response_id,"))

CLASSIFY_TAXPAYERS_SQL = (
    "SELECT response_id, route, dRuc, dTipoRuc, dNomb, dDV, iAfilFE, dTipoRec, dCodRes FROM "
    + taxpayer_routes_sql(EXPLODE_TAXPAYER_RESULTS_SQL.replace("SELECT * FROM ", "", 1),
                          "response_id,"))


def taxpayer_ledger_sql(numbers: str) -> str:
    """Ledger rows of the taxpayer numbers in ``numbers`` (a query of ``ruc``)."""
    answers = (f"(SELECT a.* FROM {numbers} t "
               f"JOIN {latest_answers_sql('taxpayer')} a ON a.request_key = t.ruc)")
    return (f"SELECT dRuc, route, dTipoRuc, dNomb, dDV, iAfilFE, dTipoRec, dCodRes, dMsgRes "
            f"FROM {taxpayer_routes_sql(taxpayer_results_sql(answers))} "
            f"WHERE route <> 'pending'")


VALIDATE_TAXPAYERS_SQL = taxpayer_ledger_sql(
    "(SELECT ruc FROM companies WHERE ruc IS NOT NULL)")

ACKNOWLEDGED_SQL = ("CASE WHEN a.response_id IS NOT NULL THEN coalesce(a.status = 200, false) "
                    "END AS acknowledged")

REQUEST_RECEIPTS_SQL = f"""
WITH r AS (SELECT i.invoice_id, c.company_code, i.cufe
           FROM invoices i JOIN companies c ON c.company_id = i.company_id
           WHERE i.active AND i.response_code = '0920' AND i.receipt IS NULL
             AND i.notification IS NULL AND i.cufe IS NOT NULL),
a AS {latest_answers_sql('receipt')}
SELECT r.invoice_id, r.company_code,
       json_object('gCompanyCode', r.company_code, 'dCufe', 'FE' || r.cufe) AS request,
       {ACKNOWLEDGED_SQL}
FROM r LEFT JOIN a ON a.request_key = 'FE' || r.cufe
"""

RESEND_EMAILS_SQL = f"""
WITH k AS (SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(cufe, '\\s+', '', 'g'),
                             '^Cufe', ''), '^FE', '') AS cufe
           FROM worklist WHERE cufe IS NOT NULL),
r AS (SELECT invoice_id, cufe, {company_code_sql('payload')} AS company_code,
             {email_channels_sql('payload')} AS channels
      FROM invoices WHERE active AND response_code = '0920' AND cufe IN (SELECT cufe FROM k)),
a AS {latest_answers_sql('email')}
SELECT r.invoice_id, r.company_code, r.channels,
       {email_request_sql('r.invoice_id', 'r.company_code', 'r.channels')} AS request,
       {ACKNOWLEDGED_SQL}
FROM r LEFT JOIN a ON a.request_key = r.cufe
"""

BUILD_REQUESTS_SQL = f"""
SELECT 'receipt' AS kind, i.invoice_id AS source_id,
       json_object('gCompanyCode', c.company_code, 'dCufe', 'FE' || i.cufe)::VARCHAR AS body
FROM invoices i JOIN companies c ON c.company_id = i.company_id
WHERE i.active AND i.response_code = '0920'
UNION ALL
SELECT 'queue', invoice_id, json_object('Cufe', cufe, 'TenatId', tenant_id)::VARCHAR
FROM invoices WHERE active AND queue_state = 3
UNION ALL
SELECT 'email', invoice_id,
       {email_request_sql('invoice_id', company_code_sql('payload'),
                          email_channels_sql('payload'))}::VARCHAR
FROM invoices WHERE active AND response_code = '0920'
UNION ALL
SELECT 'key_check', CAST(key_id AS VARCHAR), json_object('apiKey', api_key)::VARCHAR
FROM api_keys WHERE active
UNION ALL
SELECT 'stored', invoice_id, payload FROM invoices WHERE active AND response_code = '0141'
"""

PACK_TAXPAYER_BATCHES_SQL = """
SELECT batch, count(*) AS rows,
       json_object('gCompanyCode', '0001', 'xRucDV', json_object('rRucDV', json_object(
         'gRucDV', to_json(list(json_object('dRuc', ruc, 'dTipoRuc', ruc_type)
                                ORDER BY pos))))) AS body
FROM (SELECT ruc, ruc_type, pos, pos // 1 AS batch
      FROM (SELECT ruc, ruc_type,
                   row_number() OVER (ORDER BY ruc ASC NULLS FIRST, company_id) - 1 AS pos
            FROM companies))
GROUP BY batch
"""
