"""Reference SQL of the queries, for DuckDB over views named like the tables.

Each statement states independently what a query returns; the test suite runs both and
compares the results as multisets of rows.
"""

from __future__ import annotations

from facturaflow.plans import (billing, changes, copy, duplicates, reconcile, recovery, repair, report,
                                selections, sends, submit, typed_keys)
from facturaflow.streaming import awaited, jobs


def all_sql() -> dict[str, str]:
    return {
        "find_duplicate_documents": duplicates.FIND_DUPLICATE_DOCUMENTS_SQL,
        "apply_invoice_changes": changes.APPLY_INVOICE_CHANGES_SQL,
        "refresh_outcome_report": changes.REFRESH_OUTCOME_REPORT_SQL,
        "resolve_interrupted_sends": sends.RESOLVE_INTERRUPTED_SENDS_SQL,
        "correct_mistyped_keys": typed_keys.CORRECT_MISTYPED_KEYS_SQL,
        "await_key_verdicts": awaited.AWAIT_VERDICTS_SQL,
        "item_sales_by_month": billing.ITEM_SALES_BY_MONTH_SQL,
        "monthly_net_billing": billing.MONTHLY_NET_BILLING_SQL,
        "recover_missing_keys": recovery.RECOVER_MISSING_KEYS_SQL,
        "find_unbooked_documents": recovery.FIND_UNBOOKED_DOCUMENTS_SQL,
        "settle_resubmitted_invoices": recovery.SETTLE_RESUBMITTED_INVOICES_SQL,
        "deliver_due_requests": submit.DUE_REQUESTS_SQL,
        "stream_unconfirmed_invoices": jobs.STREAM_UNCONFIRMED_INVOICES_SQL,
        "fetch_missing_pages": recovery.MISSING_PAGES_SQL,
        "reconcile_worklist": reconcile.RECONCILE_WORKLIST_SQL,
        "snapshot_key_counts": reconcile.SNAPSHOT_KEY_COUNTS_SQL,
        "audit_period": reconcile.AUDIT_PERIOD_SQL,
        "promote_queued": reconcile.PROMOTE_QUEUED_SQL,
        "deactivate_unregistered": reconcile.DEACTIVATE_UNREGISTERED_SQL,
        "match_worklist": reconcile.MATCH_WORKLIST_SQL,
        "recover_protocol": reconcile.RECOVER_PROTOCOL_SQL,
        "reconcile_protocol": reconcile.RECONCILE_PROTOCOL_SQL,
        "stale_worklist_report": reconcile.STALE_WORKLIST_REPORT_SQL,
        "worklist_backlog_by_tenant": reconcile.WORKLIST_BACKLOG_BY_TENANT_SQL,
        "filter_incomplete": repair.FILTER_INCOMPLETE_SQL,
        "take_pending_batch": repair.TAKE_PENDING_BATCH_SQL,
        "decode_keys": repair.DECODE_KEYS_SQL,
        "price_load_status": repair.PRICE_LOAD_STATUS_SQL,
        "resolve_issue_time": repair.RESOLVE_ISSUE_TIME_SQL,
        "backfill_key_fields": repair.BACKFILL_KEY_FIELDS_SQL,
        "tenant_report": report.TENANT_REPORT_SQL,
        "export_report_html": report.EXPORT_REPORT_HTML_SQL,
        "count_by_outcome": report.COUNT_BY_OUTCOME_SQL,
        "duplicate_key_report": report.DUPLICATE_KEY_REPORT_SQL,
        "malformed_key_report": report.MALFORMED_KEY_REPORT_SQL,
        "late_invoice_report": report.LATE_INVOICE_REPORT_SQL,
        "orphan_invoices": report.ORPHAN_INVOICES_SQL,
        "uncertified_issuers": report.UNCERTIFIED_ISSUERS_SQL,
        "top_rejecting_companies": report.TOP_REJECTING_COMPANIES_SQL,
        "queue_aging": report.QUEUE_AGING_SQL,
        "receipt_backlog_aging": report.RECEIPT_BACKLOG_AGING_SQL,
        "certificate_expiry_report": report.CERTIFICATE_EXPIRY_REPORT_SQL,
        "amount_payload_mismatch": report.AMOUNT_PAYLOAD_MISMATCH_SQL,
        "filter_state": selections.FILTER_STATE_SQL,
        "filter_missing_receipt": selections.FILTER_MISSING_RECEIPT_SQL,
        "filter_date_range": selections.FILTER_DATE_RANGE_SQL,
        "filter_month": selections.FILTER_MONTH_SQL,
        "exclude_backup_tenants": selections.EXCLUDE_BACKUP_TENANTS_SQL,
        "join_company_codes": selections.JOIN_COMPANY_CODES_SQL,
        "lookup_keys": selections.LOOKUP_KEYS_SQL,
        "company_certificates": selections.COMPANY_CERTIFICATES_SQL,
        "tenant_active_keys": selections.TENANT_ACTIVE_KEYS_SQL,
        "count_pending": selections.COUNT_PENDING_SQL,
        "count_by_key": selections.COUNT_BY_KEY_SQL,
        "dedupe_rejected_by_key": selections.DEDUPE_REJECTED_BY_KEY_SQL,
        "assign_batches": selections.ASSIGN_BATCHES_SQL,
        "normalize_keys": selections.NORMALIZE_KEYS_SQL,
        "split_key_file": selections.SPLIT_KEY_FILE_SQL,
        "classify_submissions": submit.CLASSIFY_SUBMISSIONS_SQL,
        "last_write_wins": submit.LAST_WRITE_WINS_SQL,
        "distinct_note_payloads": submit.DISTINCT_NOTE_PAYLOADS_SQL,
        "submit_credit_notes": submit.SUBMIT_CREDIT_NOTES_SQL,
        "submit_credit_notes_once": submit.SUBMIT_CREDIT_NOTES_ONCE_SQL,
        "release_queue": submit.RELEASE_QUEUE_SQL,
        "first_valid_key": submit.FIRST_VALID_KEY_SQL,
        "resolve_tenant_sources": submit.RESOLVE_TENANT_SOURCES_SQL,
        "classify_acks": submit.CLASSIFY_ACKS_SQL,
        "note_state_audit": submit.NOTE_STATE_AUDIT_SQL,
        "response_retry_report": submit.RESPONSE_RETRY_REPORT_SQL,
        "resubmit_rejected": submit.RESUBMIT_REJECTED_SQL,
        "extract_errors": submit.EXTRACT_ERRORS_SQL,
        "serialize_responses": submit.SERIALIZE_RESPONSES_SQL,
        "select_email_channel": submit.SELECT_EMAIL_CHANNEL_SQL,
        "explode_taxpayer_results": submit.EXPLODE_TAXPAYER_RESULTS_SQL,
        "classify_taxpayers": submit.CLASSIFY_TAXPAYERS_SQL,
        "validate_taxpayers": submit.VALIDATE_TAXPAYERS_SQL,
        "resume_taxpayer_stream": jobs.RESUME_TAXPAYER_STREAM_SQL,
        "request_receipts": submit.REQUEST_RECEIPTS_SQL,
        "resend_emails": submit.RESEND_EMAILS_SQL,
        "build_requests": submit.BUILD_REQUESTS_SQL,
        "pack_taxpayer_batches": submit.PACK_TAXPAYER_BATCHES_SQL,
        "protocol_conflicts": report.PROTOCOL_CONFLICTS_SQL,
        "copy_product_codes": copy.COPY_PRODUCT_CODES_SQL,
        "drain_worklist_stream": jobs.DRAIN_WORKLIST_STREAM_SQL,
        "backfill_stream": jobs.BACKFILL_STREAM_SQL,
        "stream_dedupe_responses": jobs.STREAM_DEDUPE_RESPONSES_SQL,
        "stream_submission_outcomes": jobs.STREAM_SUBMISSION_OUTCOMES_SQL,
        "stream_portal_verdicts": jobs.STREAM_PORTAL_VERDICTS_SQL,
        "stream_daily_outcomes": jobs.STREAM_DAILY_OUTCOMES_SQL,
    }
