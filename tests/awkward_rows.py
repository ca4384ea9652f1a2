"""Edge-case rows appended to the sample tables. All are synthetic, and many are deliberately malformed."""

from datetime import date, datetime, timedelta

from tests.samples import (
    CSV_PREAMBLE,
    DAY_CLOSE_TEXT,
    BASE_TIMESTAMP,
    make_gateway_row,
    encode_base64url,
    make_file_part,
    make_lake_object,
    make_message_with_attachments,
    make_message,
    make_receipt,
    make_text_part,
    make_workbook,
)

_EDGE_CASE_JOURNAL = "".join(
    [
        make_receipt(
            "0001", "MEGA   Bs 10,00", "  MEGA - MAN Bs 10,005", "TOTAL Bs 20,01"
        ).lstrip(),
        make_receipt(
            "0002",
            "RIF/C.I.:",
            "RAZON SOCIAL:\u00a0PEÑA\u2003",
            "SUBTOTAL Bs 1,00",
            "TOTAL Bs 2,00",
        ),
        make_receipt(
            "0003",
            "UBII Bs 1,2,3",
            "ZELLE Bs 12.345.678,50",
            "CXC Bs 0,00001",
            "TOTAL Bs -",
        ),
        make_receipt(
            "0004",
            "MEGA Bs 10,00",
            "UBII\nBs 5,00",
            "VALE Bs 1,00",
            "xSENIAT y",
            time="25:61",
        ),
        make_receipt("0005", "TOTAL Bs -0,00", "EFEC - BS Bs -0,00", serial=None),
        make_receipt("0006", "MEGA Bs 10,00", day="30-03-2026", time="00:04"),
        make_receipt("0007", time="later"),
        make_receipt("0008", day="31-02-2026"),
        make_receipt("0009", day="01-01-0000"),
        make_receipt("none"),
        make_receipt(
            "0031",
            "#FAC: 0001",
            "#CONTROL/SERIAL IF:ODD0000001",
            kind="NOTA DE CREDITO",
        ),
    ]
)

_GATEWAY_WORKBOOK = make_workbook(
    [
        ["Informe"],
        [],
        [" Fecha Transacción "],
        make_gateway_row("2026-03-29 12:55:00", 10, "M2", 2),
        make_gateway_row("29/03/2026 13:15:00", "10.00", "M1", 3.9),
        make_gateway_row("2026-03-29 12:55:00", 10, "M2", 2),
        make_gateway_row(datetime(2026, 3, 29, 12, 55), 10, "M1", 9),
        make_gateway_row("2026-03-29 13:15:01", 10, seq_num=4),
        make_gateway_row("2026-03-29 13:05:00", 10, seq_num=5, reversed_=1),
        make_gateway_row("2026-03-29 13:05:00", 10, seq_num=6, code="51"),
        make_gateway_row("2026-03-29 13:05:00", 10.01, seq_num=" 7 ", reversed_=None),
        make_gateway_row("2026-03-29 23:59:59", 10, seq_num=8),
        make_gateway_row("Total", 10),
        make_gateway_row(" ", 1e22, seq_num=None),
        make_gateway_row("2026-03-29 13:05:00", "1d"),
        make_gateway_row("2026-03-29 13:05:00", True),
        make_gateway_row("2026-03-29 13:05:00", " ", seq_num=1),
        make_gateway_row("2026-03-29 13:05:00", 1, seq_num="7.9"),
        make_gateway_row(None, 10),
    ]
)

_BATCH_DETAILS_WORKBOOK = make_workbook(
    [
        ["Lote"],
        *(
            [
                7,
                day,
                "10:00",
                "Compra",
                str(n),
                "card",
                "TDD",
                "1",
                1.005,
                1,
                "1%",
                0.1,
                "0",
                0,
                flag,
            ]
            for n, (day, flag) in enumerate(
                [
                    ("1-4-2026", "No"),
                    (datetime(2026, 4, 1, 9), False),
                    ("ayer", 0),
                    (45000, ""),
                    (None, None),
                ]
            )
        ),
        ["siete", *[1] * 14],
    ]
)


def _order_row(store_id, order_number, total, first="Local"):
    id_cells = [first, order_number, store_id, *["x"] * 4]
    return [*id_cells, "Entregado", "2026-03-29 10:00", *[None] * 10, total, *[""] * 22]


_ORDERS_WORKBOOK = make_workbook(
    [
        ["Pedidos"],
        ["Local"],
        _order_row("S1", "1", 5),
        _order_row("S1", "1", 4),
        _order_row("S1", "2", " "),
        _order_row("S1", "3", "gratis"),
        _order_row("", "4", 1),
        _order_row("S1", "5", 1, first=" "),
    ]
)

_JSON_STATEMENT = (
    '[{"0": 9, "1": "5/3/2026", "2": 0, "8": 12.50, "9": " 1.037,50 Bs ", "10": "n/a", "11": "1d"},'
    ' {"0": "9", "1": "31/02/2026"}, {"0": "9", "2": "1", "2": "1.0"}, {"0": " ", "3": " "}, {},'
    ' {"0": "-", "6": " Total "}, {"0": null, "1": "bad"}]'
)

_CSV_STATEMENT = (
    CSV_PREAMBLE
    + 'T1,7,1,5/3/2026,"Com""pra, y\r\nmás",\'\'01,1,31/02/2026,,"1,250.50",1d,0,a"b,,1,extra\r\n'
    + 'T1,7,2,05/03/2026\nT1,7\n\n ,x\nTotales,1,2,3\n"T2"x,7,3,\ntotales,,\n\n'
).encode("latin-1")


def _lake_rows():
    folder = "Odd/2026/03/31/"
    next_report = DAY_CLOSE_TEXT.replace("0412", "0415").replace("00001201", "00001210")
    files = {
        "FAC odd #1.txt": _EDGE_CASE_JOURNAL,
        "fac_crlf.TXT": _EDGE_CASE_JOURNAL.replace("\n", "\r\n").replace(
            "20,01", "20,02"
        ),
        "FAC_latin.txt": make_receipt("0010", "RAZON SOCIAL: AÑO").encode("latin-1"),
        "FAC_empty.txt": b"",
        "NC.txt": _EDGE_CASE_JOURNAL,
        "REPZ_odd.txt": DAY_CLOSE_TEXT,
        "REPZ_same_id.txt": DAY_CLOSE_TEXT.replace("1.175,00", "9,00"),
        "REPZ_short_id.txt": DAY_CLOSE_TEXT.replace("0412", "412"),
        "REPZ_long_id.txt": DAY_CLOSE_TEXT.replace("0412", "1" * 19),
        "REPZ_decoy.txt": "\ufeff\nVENTAS\nTOTAL VENTA Bs 7,00\n"
        + next_report.replace("\n", "\r\n"),
        "REPZ_no_end.txt": DAY_CLOSE_TEXT.replace(
            "CORRECCIONES", "correcciones"
        ).replace("DESCUENTOS", ""),
        "REPZ_names.txt": DAY_CLOSE_TEXT.replace("0412", "1").replace(
            "MEGA - MAN", " (#7) Bs 1,00\n a (b)"
        ),
        "REPZ_no_serial.txt": DAY_CLOSE_TEXT.replace("MH", " MH"),
        "Transacciones_odd.xls": _GATEWAY_WORKBOOK,
        "Transacciones_no_header.xlsx": make_workbook(
            [["Fecha"], make_gateway_row("x", 1)]
        ),
        "Transacciones_cut.xlsx": _GATEWAY_WORKBOOK[:-30],
        "Liquidacion_narrow.xlsx": make_workbook([["Fecha"], ["2026-03-01", "U1"]]),
        "Liquidacion_odd.xlsx": make_workbook(
            [[], [" 2026-03-01", "U9", None, 7, *[None] * 2, *[4.04] * 20]]
        ),
        "Liquidación.xlsx": _GATEWAY_WORKBOOK,
        "detalles_lote_u9.xlsx": _BATCH_DETAILS_WORKBOOK,
        "orderDetails.xlsx": _ORDERS_WORKBOOK,
        "odd.json": _JSON_STATEMENT,
        "cut.json": _JSON_STATEMENT[:-1],
        "trailing.json": _JSON_STATEMENT + "]",
        "holes.json": "[{}, null]",
        "mixed.json": '[{"0": "9"}, "", 3]',
        "empty_text.json": '[{"0": "9"}, ""]',
        "nested.json": '[[{"0": "9"}]]',
        "object.json": '{"0": "9"}',
        "null.json": "null",
        "none.json": " [ ] ",
        ".hidden": b"\0",
        "_raw.gz": b"not compressed",
    }
    other_files = {
        "FAC_loose.txt": make_receipt("0002", "TOTAL Bs 3,00", time="09:00"),
        "odd/2026/02/30/orderDetails.xlsx": _ORDERS_WORKBOOK,
        "Odd/2026/03": b"also a folder",
        "Odd/../escape.txt": b"outside",
        "NORTE 2/2026/03/02/FAC_neighbour.txt": make_receipt("0011"),
        "NORTE/2026/03/02/FAC_fixed.txt": make_receipt("0012"),
        "NORTE/2026/03/03/FAC_fixed.txt": make_receipt("0013"),
    }
    content_by_path = {
        folder + name: content for name, content in files.items()
    } | other_files
    return [
        make_lake_object(path, content, minutes)
        for minutes, (path, content) in enumerate(content_by_path.items())
    ]


def _nest_parts(depth, part):
    for _ in range(depth):
        part = {"mimeType": "message/rfc822", "parts": [None, 3, "text", [], part, {}]}
    return part


def _alert_messages():
    english_body = "Alex Uno sent you money\nAmount $1,040.50\nSent on MAR  5, 2026\nTransaction number 777\nMemo  \n"
    spanish_body = "  Sam Dos LE ENVIÓ $25.\nFecha: 13/04/2026\nConfirmacion: ab12\nNotas: mesa 4\r\n"
    html_body = (
        "<!DOCTYPE html><style>p>b{}</style><script>if (a<b) 'Nadie le envió $1'</script>"
        '<!-- <p>Nadie le envió $2</p> --><p title="a>b">Cris &amp; Tr&eacute;s</p>\n\n'
        "<b>le envi&#xF3;</b>&nbsp;$9<br/>&#8217;&lt;p&gt;&apos;"
    )
    bank_a = "Bank <ALERTS@bank-a.example>"
    bank_b = "avisos@bank-b.example"
    bank_c = "banca@bank-c.example"
    return [
        make_message("odd-a1", make_text_part(english_body), From=bank_a),
        make_message(
            "odd-a0",
            root=make_text_part(english_body.replace("Uno", "Otro")),
            From=bank_a,
            minutes=9,
        ),
        make_message(
            "odd-a2", make_text_part("Alex Uno sent you money\nAmount $,"), From=bank_a
        ),
        make_message(
            "odd-b1", make_text_part("x" * 200_000 + "\n" + spanish_body), From=bank_b
        ),
        make_message(
            "odd-c1",
            make_text_part(" \u00a0\n"),
            make_text_part(html_body, "text/html"),
            From=bank_c,
        ),
        make_message(
            "odd-c2",
            make_text_part(b"Se\xf1or le envio $3"),
            From=bank_c,
            Date="31 Feb 2026 10:00",
        ),
        make_message(
            "odd-c3",
            make_text_part("") | {"body": {"data": "!!"}},
            make_text_part(spanish_body),
            From=bank_c,
        ),
        make_message(
            "odd-stranger",
            make_text_part(english_body),
            From=None,
            Date="5 mar 2026 01:02 GMT (UTC)",
        ),
    ]


def _mail_rows():
    journal = make_receipt("0020", "TOTAL Bs 1,00")
    credit_note = make_receipt("0040", kind="NOTA DE CREDITO")
    messages_with_attachments = [
        make_message_with_attachments(
            "odd-01",
            [("REPZ_m.txt", DAY_CLOSE_TEXT), ("FAC_m.txt", _EDGE_CASE_JOURNAL)],
            minutes=5,
        ),
        make_message_with_attachments(
            "odd-02",
            [("FAC_m.txt", journal), ("FAC_m.txt", journal), ("FAC_0.txt", b"")],
        ),
        make_message_with_attachments(
            "odd-03",
            [("NC_m.txt", credit_note), ("ndc_m.TXT", credit_note), (None, "x")],
        ),
        make_message_with_attachments(
            "odd-04",
            [("FAC_a.txt", journal), ("FAC_b.txt", None), ("NC_b.txt", credit_note)],
        ),
        make_message_with_attachments(
            "odd-05",
            [
                ("transacciones_orderDetails.xls", _ORDERS_WORKBOOK),
                ("m.json", _JSON_STATEMENT),
            ],
        ),
        make_message_with_attachments(
            "odd-06",
            [("detalles_lote_U9.xlsx", _BATCH_DETAILS_WORKBOOK), ("null.json", "null")],
        ),
        make_message_with_attachments(
            "odd-07",
            [("TransaccionesRealizadas.CSV", _CSV_STATEMENT), ("open.csv", 'a,"b\n')],
        ),
        make_message_with_attachments(
            "odd-08", [("FAC_undated.txt", journal)], Date="yesterday"
        ),
        make_message_with_attachments(
            "odd-10",
            [("REPZ_n.txt", "no report"), ("n.json", "[]"), ("lost.json", None)],
        ),
        make_message_with_attachments(
            "odd-09",
            [
                ("NC.txt", _EDGE_CASE_JOURNAL),
                ("odd.json", "[]"),
                ("cut.json", None),
                ("lost.txt", "x"),
            ],
            labels=["odd-done", None, "odd", "odd", "unknown"],
            Date="Tue, 31 Mar 2026 00:30:00 +1400",
        ),
    ]
    nested_message = make_message(
        "odd-deep",
        None,
        "cut {",
        "[]",
        _nest_parts(150, make_file_part("FAC_deep.txt", "d")),
    )
    base64_cases = {
        "bare": encode_base64url("ab").rstrip("="),
        "short": "abcde",
        "plus": "ab+/",
        "null": None,
    }
    other_messages = [
        nested_message,
        nested_message,
        make_message(
            "odd-bad",
            *(make_file_part(f"FAC_{name}.txt", name) for name in base64_cases),
        ),
        make_message("odd-root", root=make_file_part("FAC_root.txt", "r"), labels=None),
        make_message("odd-bare", root={"headers": None}, labels=[]),
        make_message("odd-t1", Message_ID="<1>", In_Reply_To=" <2> "),
        make_message("odd-t2", Message_ID="<2>", in_reply_to="<1>"),
        *(
            make_message(f"odd-twin{n}", Message_ID="<twin>", In_Reply_To="<gone>")
            for n in range(2)
        ),
    ]
    attachments = [
        {"msg_id": "odd-bad", "attachment_id": name, "data": base64_cases[name]}
        for name in base64_cases
    ]
    attachments += [
        {"msg_id": "odd-deep", "attachment_id": "d", "data": encode_base64url(journal)}
    ] * 2
    attachments += [
        row
        for _, attachment_rows in messages_with_attachments
        for row in attachment_rows
    ]
    return [
        row for row, _ in messages_with_attachments
    ] + other_messages + _alert_messages(), attachments


def _staged_lines():
    batches = [
        [
            '{"num_documento": 1.50, "rif_cliente": true, "total": "-3.50", "igtf": 1e2}',
            " \t",
            "{}",
        ],
        [
            '{"total": "x", "total": 1, "medios_pago": "[1]", "razon_social": "\\"\\u00f1 12\\\\"}'
        ],
        [
            '{"processed_at": "2026-03-29T23:30:00.5-04:00", "Total": null, "extra": {"total": []}}'
        ],
        [
            '{"processed_at": "2026-03-29T23:30:00", "fecha_documento": "2026-02-30"}',
            "{}",
        ],
        ['{"total": "1d", "cambio": true}'],
        ['{"medios_pago": [1], "fecha_documento": 20260329}'],
        [
            '{"total": 1} trailing',
            '{"total": 01}',
            "{'total': 1}",
            '{"total": NaN}',
            "null",
            "{}{}",
        ],
        [""],
    ]
    return [
        {"batch_id": -batch_id, "line_no": line_no, "line": line}
        for batch_id, lines in enumerate(batches, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def _fiscal_history():
    def make_row(doc_number, days=0, minutes=0, **overrides):
        return {
            "num_documento": doc_number,
            "tipo_documento": "FACTURA",
            "serial_impresora": "ODD0000001",
            "fecha_documento": date(2025, 7, 30) + timedelta(days=days),
            "etiqueta": "ODD",
            "filename": "old.txt",
            "processed_at": BASE_TIMESTAMP + timedelta(minutes=minutes, microseconds=7),
        } | overrides

    def make_credit_note(doc_number, invoice_number, total, **overrides):
        credit_fields = {
            "tipo_documento": "NOTA DE CREDITO",
            "num_factura_origen": invoice_number,
            "total": total,
        }
        return make_row(doc_number, 5, **credit_fields, **overrides)

    tenders = "[{'medio': 'A', 'monto': 1.005}, {'medio': 'A', 'monto': None}, {'medio': 'B', 'monto': -1.01}]"
    return [
        make_row("0001", minutes=9, etiqueta="CONTINGENCIA_FINAL_LOCAL", total=0.0),
        make_row("0002", minutes=9, etiqueta="CONTINGENCIA_FINAL_LOCAL", total=0.0),
        make_row(
            "0002",
            1,
            total=2.675,
            rif_cliente="j-1",
            razon_social=" Año  uno",
            medios_pago=tenders,
        ),
        make_row("2", 3, total=1.0, rif_cliente="J.1", razon_social='🎂 "dos"\n'),
        make_row("0009", 4, total=5.0, rif_cliente="J1", razon_social="AÑO UNO"),
        make_row("0009", 4, total=None, rif_cliente="J1", razon_social="AÑO UNO"),
        make_row("9" * 18, rif_cliente="--", razon_social=""),
        make_row("9" * 19, tipo_documento="NOTA DE DEBITO"),
        make_row("A7", serial_impresora=None),
        make_credit_note("1", "02", 2.0),
        make_credit_note(
            "2", "2", 0.69, serial_impresora="ODD0000002", serial_control="ODD0000001"
        ),
        make_credit_note("3", "1", None),
        make_credit_note("4", None, 1.0),
        make_credit_note("5", "9", 1.0),
    ]


def _gateway_history():
    def make_row(timestamp, exchange_rate=None, **overrides):
        defaults = {
            "etiqueta": "ODD",
            "filename": "old.xlsx",
            "processed_at": BASE_TIMESTAMP,
            "moneda_cambio": "USD",
        }
        return (
            defaults
            | {"fecha_transaccion": timestamp, "tasa_cambio": exchange_rate}
            | overrides
        )

    return [
        make_row("2025-08-01 10:00:00", 31.0, rif=" X-1", pan_pci="shared"),
        make_row("01/08/2025 11:00:00", 30.0, rif="X-2", telefono="shared", pan_pci=""),
        make_row("2025-08-02 10:00:00", 0.0, rif="X-3", telefono="shared ", pan_pci=""),
        make_row("Total", 99.0, rif="V-00000000", telefono="shared", pan_pci="shared"),
        make_row("2026-02-02 10:00:00", terminal="X", seq_num=1, codigo_respuesta="00"),
        make_row(
            "02/02/2026 11:00:00",
            terminal="X",
            seq_num=1,
            codigo_respuesta="0",
            monto=-1.0,
        ),
    ]


def _delivery_history():
    def make_row(order_number, minutes=0, **overrides):
        defaults = {
            "nombre_local": "L",
            "id_local": "S1",
            "etiqueta": "ODD",
            "filename": "old.xlsx",
        }
        return (
            defaults
            | {
                "nro_pedido": order_number,
                "processed_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
            }
            | overrides
        )

    return [
        make_row("1", total_pedido=9.0),
        make_row(
            "2",
            600,
            total_pedido=None,
            fecha_pedido="2026-02-30 10:00",
            es_pagadero="Sí",
        ),
        make_row(
            "2",
            600,
            total_pedido=1.0,
            fecha_pedido="2026-02-30 10:00",
            es_pagadero="Sí",
        ),
        make_row(
            "9", fecha_pedido="2026-02-01 23:50", entregado_el="2026-02-02 00:20:30"
        ),
        make_row(""),
        make_row(None),
    ]


def _archive_rows():
    archive_text = "antes factura:7 fecha:01-02-2025 serial:ODD9\n"
    archive_text += "Factura: 7\nFECHA: 02-02-2025\nSERIAL: ODD9 x\nRIF/C.I.: "
    return [
        make_lake_object(
            "odd/a.txt",
            archive_text + "FACTURA: x FECHA: 01-01-2025 FACTURA:8 FECHA:01-01-2025",
        ),
        make_lake_object(
            "odd/b.txt", "FACTURA: 0001 FECHA: 01-01-2025 SERIAL: ODD0000001"
        ),
        make_lake_object("odd/a.TXT", archive_text),
    ]


def build_edge_case_rows():
    """Return the edge-case rows, keyed by table name."""
    messages, attachments = _mail_rows()
    loaded_filenames = [
        "Odd/2026/03/31/orderDetails.xlsx",
        "x/fac_latin.txt",
        "FAC_empty.txt/",
        None,
    ]
    return {
        "branches": [
            {"list_pos": 900, "etiqueta": "ODD"},
            {"list_pos": -1, "etiqueta": "Odd"},
        ],
        "mail_labels": [
            {"id": "odd", "name": "odd"},
            {"id": "odd-done", "name": "procesado"},
        ],
        "mail_messages": messages,
        "mail_attachments": attachments,
        "lake_objects": _lake_rows(),
        "archive_objects": _archive_rows(),
        "load_ledger": [
            {"feed": feed, "filename": name, "processed_at": BASE_TIMESTAMP}
            for name in loaded_filenames
            for feed in ("pedidosya", "facturas")
        ],
        "staged_lines": _staged_lines(),
        "fiscal_history": _fiscal_history(),
        "gateway_history": _gateway_history(),
        "delivery_history": _delivery_history(),
    }
