"""Decision tables for the rules read from embedded JSON, XML and pages.

All bodies and keys below are made up for the test.
"""

import json

import pytest

from facturaflow.functions import documents as docs

SUBMISSION_CASES = [
    ('{"Data":[{"gResProc":{"dCodRes":"0920","dMsgRes":"ok"},'
     '"xProtFe":[{"rProtFe":{"dCufe":"FE01"}}]}]}', "processed", "0920", "ok", "FE01"),
    ('{"Data":[{"gResProc":{"dCodRes":"0260"}}]}', "queued", "0260", None, None),
    ('{"Data":[{"gResProc":{"dCodRes":"0422","dMsgRes":"x"}}]}', "unknown_code", "0422", "x",
     None),
    ('{"Data":[{}]}', "no_result", None, None, None),
    ('{"Data":null,"Status":{"Code":"A400"}}', "error", None, None, None),
    ('{"Status":{"Code":200}}', "ignored", None, None, None),
    ('{}', "ignored", None, None, None),
    ('{"data":[{"gResProc":{"dCodRes":"0920"}}]}', "ignored", None, None, None),
    ('{"Data":[]}', "malformed", None, None, None),
    ('<html>502</html>', "malformed", None, None, None),
    ('{"Data":[{"gResProc":{"dCodRes":"0920"}}], "x', "malformed", None, None, None),
    ('', "malformed", None, None, None),
    (None, "malformed", None, None, None),
]


def test_submission_outcomes(spark):
    df = spark.createDataFrame([(b,) for b, *_ in SUBMISSION_CASES], "body string")
    f = docs.submission_fields("body")
    got = df.select(*[v.alias(k) for k, v in f.items()]).collect()
    for (body, outcome, code, message, cufe), row in zip(SUBMISSION_CASES, got):
        assert (row.outcome, row.code, row.message, row.returned_cufe) == \
            (outcome, code, message, cufe), body


ERROR_CASES = [
    ('{"Data":null,"Status":{"Code":"A400","Message":{"dCodRes":"0141","dMsgRes":"amb"}}}',
     "0141", "amb"),
    ('{"Data":null,"Status":{"dCodRes":"0422","Code":400,"Message":"RUC no inscrito"}}',
     "0422", "RUC no inscrito"),
    ('{"Data":null,"Status":{"Code":401,"Message":"clave"}}', "401", "clave"),
    ('{"Data":null,"Errors":[{"dCodRes":"0999","dMsgRes":"interno"}]}', None,
     [{"dCodRes": "0999", "dMsgRes": "interno"}]),
    ('{"Data":null}', None, None),
]


def test_error_shapes(spark):
    df = spark.createDataFrame([(b,) for b, *_ in ERROR_CASES], "body string")
    code, message = docs.error_fields("body")
    got = df.select(code.alias("c"), message.alias("m")).collect()
    for (body, c, m), row in zip(ERROR_CASES, got):
        assert row.c == c, body
        if isinstance(m, list):
            assert json.loads(row.m) == m
        else:
            assert row.m == m, body


def test_stored_response(spark):
    rows = [('{"Data":[{"xProtFe":[{"rProtFe":{"gInfProt":{"dProtAut":"01"}}}]}]}',
             [{"rProtFe": {"gInfProt": {"dProtAut": "01"}}}]),
            ('{"Data":null,"Errors":[{"dCodRes":"1"}]}', [{"dCodRes": "1"}]),
            ('{"Data":[]}', None), ('{"x":1}', None), ('{"Data":[{}]}', None)]
    df = spark.createDataFrame([(b,) for b, _ in rows], "body string")
    got = [r.s for r in df.select(docs.stored_response("body").alias("s")).collect()]
    assert [json.loads(g) if g else None for g in got] == [w for _, w in rows]


XML_CASES = [
    ("<rProtFe><gInfFE><dProtAut>0012</dProtAut></gInfFE></rProtFe>", "0012"),
    ('<rProtFe xmlns="http://x.invalid"><gInfFE><dProtAut>7</dProtAut></gInfFE></rProtFe>', "7"),
    ("<rProtFe><gInf", None),
    ("<rProtFe><gInfFE><dProtAut>5</dProtAut><dFec", None),
    ("<other><gInfFE><dProtAut>1</dProtAut></gInfFE></other>", None),
    ("", None),
    (None, None),
]


def test_xml_protocol(spark):
    df = spark.createDataFrame([(x,) for x, _ in XML_CASES], "x string")
    got = [r.p for r in df.select(docs.xml_protocol("x").alias("p")).collect()]
    assert got == [w for _, w in XML_CASES]


def test_recover_protocol_order_and_broken_xml(spark):
    json_ok = '{"xProtFe":[{"rProtFe":{"gInfProt":{"dProtAut":"J1"}}}]}'
    rows = [("S1", "<rProtFe><gInfFE><dProtAut>X1</dProtAut></gInfFE></rProtFe>", json_ok,
             "S1", "stored"),
            ("", "<rProtFe><gInfFE><dProtAut>X1</dProtAut></gInfFE></rProtFe>", json_ok,
             "X1", "xml"),
            (None, "<rProtFe><gInf", json_ok, None, "xml"),
            (None, "", json_ok, "J1", "json"),
            (None, None, '{"xProtFe":[]}', None, "json"),
            (None, None, None, None, None)]
    df = spark.createDataFrame([r[:3] for r in rows], "s string, x string, j string")
    p, s = docs.recover_protocol("s", "x", "j")
    got = [(r.p, r.src) for r in df.select(p.alias("p"), s.alias("src")).collect()]
    assert got == [(r[3], r[4]) for r in rows]


def test_page_profiles(spark):
    rows = [("NOSOTROS", False, True, False, False),
            ("factura", False, False, False, False),
            ("NOTA DE CREDITO", True, True, False, False),
            ("FECHA AUTORIZACIÓN: hoy", False, False, True, False),
            ("CUFE, digestValue o Ambiente inexistente. FACTURA", True, True, False, True),
            (None, False, False, False, False)]
    df = spark.createDataFrame([(r[0],) for r in rows], "body string")
    flags = docs.page_flags("body")
    got = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]


def test_email_channel_selection(spark):
    two = ('{"gExtra":{"gNotification":{"dChannels":[{"dChannelName":"SMS"},'
           '{"dChannelName":"Email","to":"a"},{"dChannelName":"Email","to":"b"}]}}}')
    none = '{"gExtra":{"gNotification":{"dChannels":[{"dChannelName":"SMS"}]}}}'
    lower = '{"gExtra":{"gNotification":{"dChannels":[{"dChannelName":"email"}]}}}'
    empty = '{"gExtra":{"gNotification":{"dChannels":[]}}}'
    missing = '{"gExtra":{}}'
    df = spark.createDataFrame([(p,) for p in (two, none, lower, empty, missing)],
                               "payload string")
    got = [r.c for r in df.select(docs.email_channels("payload").alias("c")).collect()]
    parsed = [json.loads(g) if g is not None else None for g in got]
    assert parsed == [[{"dChannelName": "Email", "to": "a"}], [{"dChannelName": "SMS"}],
                      [{"dChannelName": "email"}], [], None]


def test_ack_rules(spark):
    rows = [("receipt", 200, None, True), ("receipt", 500, "{}", False),
            ("queue", 200, '{"proccesResul":true}', True),
            ("queue", 200, '{"proccesResul":"true"}', False),
            ("queue", 200, '{"proccesResul":false}', False),
            ("queue", 504, '{"proccesResul":true}', False),
            ("key_check", 200, '{"Data":{"DataSource":"h"},"Status":{"Code":200}}', True),
            ("key_check", 200, '{"Data":{"DataSource":"h"},"Status":{"Code":"200"}}', True),
            ("key_check", 200, '{"Status":{"Code":200}}', False),
            ("key_check", 200, '{"Data":[1],"Status":{"Code":200}}', False),
            ("key_check", 200, "not json", False)]
    df = spark.createDataFrame([r[:3] for r in rows], "kind string, status int, body string")
    got = [r.ok for r in df.select(docs.ack_ok("kind", "status", "body").alias("ok")).collect()]
    assert got == [r[3] for r in rows]


def test_taxpayer_results_and_routes(spark):
    body = json.dumps({"Data": [{"xResRucDV": {"rResRucDV": [
        {"gResRucDV": {"dRuc": "1-1", "dTipoRuc": "2", "dNomb": "A", "dDV": "1",
                       "iAfilFE": "1", "dTipoRec": "2",
                       "gResProc": {"dCodRes": "0724", "dMsgRes": "m"}}},
        {"gResRucDV": {"dRuc": "2-2", "dTipoRuc": "1", "dNomb": "B", "dDV": "2",
                       "iAfilFE": "0", "dTipoRec": "1",
                       "gResProc": {"dCodRes": "0723", "dMsgRes": "n"}}}]}}]})
    from facturaflow.plans.submit import _taxpayer_rows, classify_taxpayers
    df = spark.createDataFrame([(1, body), (2, '{"Data":[]}'), (3, "oops")],
                               "response_id long, body string")
    got = classify_taxpayers(_taxpayer_rows(df)).orderBy("dRuc").collect()
    assert [(r.route, r.dRuc, r.dNomb, r.dTipoRuc, r.iAfilFE) for r in got] == [
        ("affiliated", "1-1", "A", "2", "1"), ("not_affiliated", "2-2", "", "", "0")]


LOOKUP = "https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE"
