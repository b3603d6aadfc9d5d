"""Explicit schemas of the invoicing tables, as DDL strings.

Every read uses one of these, so codes such as ``0920`` stay text and timestamps are
read without a zone.
"""

TENANTS = ("tenant_id int, tenant string, catalog string, created_at timestamp_ntz")

API_KEYS = ("key_id bigint, tenant_id int, api_key string, active boolean, created_at timestamp_ntz")

COMPANIES = ("company_id string, tenant_id int, company_code string, company string, ruc string, "
    "dv string, ruc_type string, created_at timestamp_ntz")

CERTIFICATES = ("cert_id bigint, company_id string, serial string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz")

INVOICES = ("invoice_id string, tenant_id int, company_id string, cufe string, "
    "created_at timestamp_ntz, modified_at timestamp_ntz, amount decimal(18,2), "
    "active boolean, response_code string, resolution string, status_text string, "
    "queue_state int, qr_url string, auth_protocol string, payload string, response string, "
    "pac_response string, receipt string, notification string, date_issue string, "
    "issued_at timestamp_ntz, issuer_ruc string, environment tinyint, issuing_type string")

WORKLIST = ("cufe string, key_count bigint, validated boolean, url string, registered boolean, "
    "qr_used boolean, resolution string, response_code string, auth_protocol string, "
    "in_ledger boolean, amount decimal(18,2), listed_at timestamp_ntz")

PORTAL_PAGES = ("url string, status int, body string, fetched_at timestamp_ntz")

CREDIT_NOTES = ("note_id bigint, cufe string, payload string, state string, response string, "
    "created_at timestamp_ntz")

SERVICE_RESPONSES = ("response_id bigint, request_kind string, request_key string, status int, body string, "
    "received_at timestamp_ntz")

PRODUCT_CODES = ("link_id string, product_id string, external_code string, external_system string, "
    "integrated_system_id string, description string, created_at timestamp_ntz, "
    "modified_at timestamp_ntz, created_by string, modified_by string, active boolean")

PRICE_LOG = ("log_id string, product_id string, active boolean, complete boolean, processed boolean, "
    "loaded_at timestamp_ntz")

FILE_LOG = ("log_id string, file_name string, active boolean, complete boolean, processed boolean, "
    "loaded_at timestamp_ntz")

INVOICE_CHANGES = "change_id bigint, " + INVOICES

SEND_LOG = ("send_id bigint, request_id bigint, request_kind string, request_key string, "
    "sent_at timestamp_ntz, response_id bigint")

TYPED_KEYS = ("entry_id bigint, typed string, typed_at timestamp_ntz")

# Ledger files are all text.
KEY_FILE = ("cufe string")
FOUND_LEDGER = ("cufe string, qr string")
TAXPAYER_FILE = ("dRuc string, dTipoRuc string")
TAXPAYER_LEDGER = ("dRuc string, dTipoRuc string, dNomb string, dDV string, iAfilFE string, dTipoRec string, "
    "dCodRes string, dMsgRes string")

TABLES = {
    "tenants": TENANTS,
    "api_keys": API_KEYS,
    "companies": COMPANIES,
    "certificates": CERTIFICATES,
    "invoices": INVOICES,
    "worklist": WORKLIST,
    "portal_pages": PORTAL_PAGES,
    "credit_notes": CREDIT_NOTES,
    "service_responses": SERVICE_RESPONSES,
    "product_codes": PRODUCT_CODES,
    "price_log": PRICE_LOG,
    "file_log": FILE_LOG,
    "invoice_changes": INVOICE_CHANGES,
    "send_log": SEND_LOG,
    "typed_keys": TYPED_KEYS,
}
