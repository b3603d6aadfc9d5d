"""Column expressions over the documents embedded in text columns.

Portal pages are HTML-ish text, certifier answers are XML, service answers and stored
payloads are JSON. JSON is parsed once per row into a ``VARIANT`` (``try_parse_json``),
which keeps keys case-sensitive, tells ``{"Data": null}`` from ``{}`` and gives NULL for
text that is not JSON; every field is then read from that value. Nothing here is a
Python UDF: all of it runs in the JVM under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page markers, tested as case-sensitive substrings of the raw page.
BASIC_MARKERS = ("FACTURA", "NOTA")
EXTENDED_MARKERS = ("FACTURA", "NOTA", "REEMBOLSO", "OTRO")
AUTHORIZED_MARKERS = ("FECHA AUTORIZACIÓN",)
# Sentence of the QR page for a key the portal does not know.
NOT_FOUND_SENTENCE = "CUFE, digestValue o Ambiente inexistente."

PROFILES = {
    "basic": BASIC_MARKERS,
    "extended": EXTENDED_MARKERS,
    "authorized": AUTHORIZED_MARKERS,
}

# Response codes.
CODE_PROCESSED = "0920"
CODE_QUEUED = "0260"
CODE_UNEXPECTED_ENVIRONMENT = "0141"
CODE_AFFILIATED = "0724"
CODE_NOT_AFFILIATED = "0723"
CODE_NESTED_ERROR = "A400"
RESOLUTION_PROCESSED = "Factura recibida con éxito"
STATUS_TEXT_PROCESSED = "Procesado"

# Submission outcomes.
PROCESSED, QUEUED, UNKNOWN_CODE = "processed", "queued", "unknown_code"
NO_RESULT, ERROR, IGNORED, MALFORMED = "no_result", "error", "ignored", "malformed"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- pages

def has_any(body: str | Column, markers: tuple[str, ...]) -> Column:
    """True when the text holds any marker; a NULL text gives false."""
    b = _col(body)
    test = b.contains(markers[0])
    for m in markers[1:]:
        test = test | b.contains(m)
    return F.coalesce(test, F.lit(False))


def page_flags(body: str | Column = "body") -> dict[str, Column]:
    """The three marker profiles and the not-found sentence of one page."""
    return {
        "basic": has_any(body, BASIC_MARKERS),
        "extended": has_any(body, EXTENDED_MARKERS),
        "authorized": has_any(body, AUTHORIZED_MARKERS),
        "not_found": has_any(body, (NOT_FOUND_SENTENCE,)),
    }


# ---------------------------------------------------------------- protocols

_XML_ROOT = r"^\s*(<\?xml[^>]*\?>\s*)?<rProtFe[\s>]"


def xml_protocol(c: str | Column = "pac_response") -> Column:
    """``rProtFe/gInfFE/dProtAut`` of certifier XML.

    A default namespace is accepted and leading zeros are kept. Broken XML, or a root
    other than ``rProtFe``, gives NULL.
    """
    x = _col(c)
    parsed = F.from_xml(x, "gInfFE struct<dProtAut:string>")
    return F.when(x.rlike(_XML_ROOT), parsed["gInfFE"]["dProtAut"])


def json_protocol(c: str | Column = "response") -> Column:
    """``xProtFe[0].rProtFe.gInfProt.dProtAut`` of a stored certifier JSON answer."""
    v = F.try_parse_json(_col(c))
    return F.try_variant_get(v, "$.xProtFe[0].rProtFe.gInfProt.dProtAut", "string")


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def recover_protocol(stored: str | Column = "auth_protocol",
                     xml: str | Column = "pac_response",
                     json: str | Column = "response") -> tuple[Column, Column]:
    """Protocol from the first non-empty source (stored, XML, JSON) and that source's name.

    A present but broken XML gives NULL and does not fall through to the JSON answer.
    """
    s, x, j = _col(stored), _col(xml), _col(json)
    protocol = (F.when(_present(s), s)
                .when(_present(x), xml_protocol(x))
                .when(_present(j), json_protocol(j)))
    source = (F.when(_present(s), F.lit("stored"))
              .when(_present(x), F.lit("xml"))
              .when(_present(j), F.lit("json")))
    return protocol, source


def reconcile_protocol(code: str | Column, registered: str | Column,
                       stored: str | Column = "auth_protocol",
                       xml: str | Column = "pac_response",
                       xml_value: str | Column | None = None) -> Column:
    """Protocol written back for a matched key: the stored one for processed invoices
    (NULL as ''), else the XML one when registered, else ''. ``xml_value`` is the
    protocol already read from the XML, when it was extracted earlier."""
    from_xml = xml_protocol(xml) if xml_value is None else _col(xml_value)
    return (F.when(_col(code) == CODE_PROCESSED, F.coalesce(_col(stored), F.lit("")))
            .when(F.coalesce(_col(registered), F.lit(False)),
                  F.coalesce(from_xml, F.lit("")))
            .otherwise(F.lit("")))


# ---------------------------------------------------------------- submission answers

def parse(c: str | Column = "body") -> Column:
    """Text -> VARIANT, NULL when the text is not JSON."""
    return F.try_parse_json(_col(c))


def parse_whole(c: str | Column = "body") -> Column:
    """As :func:`parse`, but NULL also where more text follows a JSON value."""
    # inside a list anything but white space after the value is an error or a second element
    v = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    return F.when(json_field(v, "$[1]").isNull(), json_field(v, "$[0]"))


def json_field(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def submission_outcome(v: Column) -> Column:
    """Outcome of a parsed submission answer (see the module constants)."""
    data = json_field(v, "$.Data")
    first = json_field(v, "$.Data[0]")
    code = json_field(v, "$.Data[0].gResProc.dCodRes", "string")
    has_result = json_field(v, "$.Data[0].gResProc").isNotNull()
    return (F.when(v.isNull(), F.lit(MALFORMED))
            .when(data.isNull(), F.lit(IGNORED))
            .when(F.is_variant_null(data), F.lit(ERROR))
            .when(first.isNull(), F.lit(MALFORMED))
            .when(~has_result, F.lit(NO_RESULT))
            .when(code == CODE_PROCESSED, F.lit(PROCESSED))
            .when(code == CODE_QUEUED, F.lit(QUEUED))
            .otherwise(F.lit(UNKNOWN_CODE)))


def submission_fields(body: str | Column = "body") -> dict[str, Column]:
    """Outcome, result code and message, and the key the service returned."""
    v = parse_whole(body)
    outcome = submission_outcome(v)
    classified = outcome.isin(PROCESSED, QUEUED, UNKNOWN_CODE)
    return {
        "outcome": outcome,
        "code": F.when(classified, json_field(v, "$.Data[0].gResProc.dCodRes", "string")),
        "message": F.when(classified, json_field(v, "$.Data[0].gResProc.dMsgRes", "string")),
        "returned_cufe": json_field(v, "$.Data[0].xProtFe[0].rProtFe.dCufe", "string"),
    }


def error_fields(body: str | Column = "body") -> tuple[Column, Column]:
    """Code and message of an error answer, trying the three shapes in order:
    ``Status.Code == 'A400'`` with the detail in ``Status.Message``; ``Status``;
    ``Errors`` kept whole as JSON text."""
    v = parse(body)
    status = json_field(v, "$.Status")
    status_code = json_field(v, "$.Status.Code", "string")
    errors = json_field(v, "$.Errors")
    nested = status_code == CODE_NESTED_ERROR
    code = (F.when(nested, json_field(v, "$.Status.Message.dCodRes", "string"))
            .when(status.isNotNull(),
                  F.coalesce(json_field(v, "$.Status.dCodRes", "string"), status_code))
            .when(errors.isNotNull(), F.lit(None).cast("string")))
    message = (F.when(nested, json_field(v, "$.Status.Message.dMsgRes", "string"))
               .when(status.isNotNull(), json_field(v, "$.Status.Message", "string"))
               .when(errors.isNotNull(), F.to_json(errors)))
    return code, message


def stored_response(body: str | Column = "body") -> Column:
    """Text to store for an answer: ``Data[0].xProtFe`` when ``Data`` is a non-empty list,
    the ``Errors`` value when ``Data`` is null, else NULL."""
    v = parse(body)
    data = json_field(v, "$.Data")
    protocol_block = json_field(v, "$.Data[0].xProtFe")
    errors = json_field(v, "$.Errors")
    return (F.when(data.isNotNull() & F.is_variant_null(data), F.to_json(errors))
            .when(json_field(v, "$.Data[0]").isNotNull(), F.to_json(protocol_block)))


# ---------------------------------------------------------------- payloads and requests

def email_channels(payload: str | Column = "payload") -> Column:
    """``gExtra.gNotification.dChannels`` as JSON text, keeping only the first channel
    named exactly ``Email`` when there is one; otherwise the whole list."""
    channels = json_field(parse(payload), "$.gExtra.gNotification.dChannels", "array<variant>")
    emails = F.filter(channels, lambda x: F.try_variant_get(x, "$.dChannelName", "string")
                      == "Email")
    chosen = F.when(F.size(emails) > 0, F.slice(emails, 1, 1)).otherwise(channels)
    return F.to_json(chosen)


def payload_company_code(payload: str | Column = "payload") -> Column:
    return json_field(parse(payload), "$.gExtra.gCompanyCode", "string")


def payload_total(payload: str | Column = "payload") -> Column:
    """``gTot.dVTot`` as decimal(18,2); NULL when absent or not a number."""
    raw = json_field(parse(payload), "$.gTot.dVTot", "string")
    return raw.try_cast("decimal(18,2)")


def to_json_body(*fields: Column) -> Column:
    """JSON text of a struct, writing NULL fields as ``null``."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def receipt_request(company_code: str | Column, cufe: str | Column) -> Column:
    return to_json_body(_col(company_code).alias("gCompanyCode"),
                        F.concat(F.lit("FE"), _col(cufe)).alias("dCufe"))


def queue_request(cufe: str | Column, tenant_id: str | Column) -> Column:
    # Field spellings are the service's wire format.
    return to_json_body(_col(cufe).alias("Cufe"), _col(tenant_id).alias("TenatId"))


def email_request(invoice_id: str | Column, company_code: str | Column,
                  channels_json: str | Column) -> Column:
    """E-mail resend request with all four attachments requested."""
    attachments = F.struct(F.lit(True).alias("dResponseAuthXML"),
                           F.lit(True).alias("dResponseXML"),
                           F.lit(True).alias("dCFe"),
                           F.lit(True).alias("dCAFE"))
    channels = F.try_parse_json(_col(channels_json))
    notification = F.struct(attachments.alias("dAttachments"), channels.alias("dChannels"))
    extra = F.struct(_col(company_code).alias("gCompanyCode"),
                     notification.alias("gNotification"))
    data = F.struct(_col(invoice_id).alias("ElectronicInvoiceId"), extra.alias("gExtra"))
    return to_json_body(data.alias("data"))


def key_check_request(api_key: str | Column) -> Column:
    return to_json_body(_col(api_key).alias("apiKey"))


# ---------------------------------------------------------------- acknowledgements

def status_code_is_200(v: Column) -> Column:
    """``Status.Code`` equal to 200, given as a number or as text."""
    return F.coalesce(json_field(v, "$.Status.Code", "string") == "200", F.lit(False))


def ack_ok(kind: str | Column, status: str | Column, body: str | Column) -> Column:
    """Success of a receipt, e-mail, queue or key-check answer.

    HTTP 200 always; a queue release also needs ``proccesResul`` JSON true, a key check
    a ``Data`` object and ``Status.Code`` 200.
    """
    v = parse(body)
    k = _col(kind)
    queue_ok = F.coalesce(json_field(v, "$.proccesResul", "boolean")
                          & (F.schema_of_variant(json_field(v, "$.proccesResul")) == "BOOLEAN"),
                          F.lit(False))
    data_is_object = F.coalesce(F.schema_of_variant(json_field(v, "$.Data")).startswith("OBJECT"),
                                F.lit(False))
    ok200 = F.coalesce(_col(status) == 200, F.lit(False))
    return (F.when(k == "queue", ok200 & queue_ok)
            .when(k == "key_check", ok200 & data_is_object & status_code_is_200(v))
            .otherwise(ok200))


# ---------------------------------------------------------------- taxpayer answers

TAXPAYER_FIELDS = ("dRuc", "dTipoRuc", "dNomb", "dDV", "iAfilFE", "dTipoRec")
BLANKED_WHEN_NOT_AFFILIATED = ("dTipoRuc", "dNomb", "dDV", "dTipoRec")

_RESULT_SCHEMA = (
    "struct<Data: array<struct<xResRucDV: struct<rResRucDV: array<struct<gResRucDV: "
    "struct<dRuc: string, dTipoRuc: string, dNomb: string, dDV: string, iAfilFE: string, "
    "dTipoRec: string, gResProc: struct<dCodRes: string, dMsgRes: string>>>>>>>>")


def taxpayer_results(body: str | Column = "body") -> Column:
    """Array of result structs of one taxpayer answer (empty for malformed bodies)."""
    parsed = F.from_json(F.when(parse(body).isNotNull(), _col(body)), _RESULT_SCHEMA)
    lists = F.transform(parsed["Data"], lambda d: d["xResRucDV"]["rResRucDV"])
    return F.coalesce(F.flatten(F.filter(lists, lambda a: a.isNotNull())), F.array())


def taxpayer_route(code: str | Column) -> Column:
    c = _col(code)
    return (F.when(c == CODE_AFFILIATED, F.lit("affiliated"))
            .when(c == CODE_NOT_AFFILIATED, F.lit("not_affiliated"))
            .otherwise(F.lit("pending")))
