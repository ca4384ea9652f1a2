"""Reference implementations for email parsing and mailbox ingestion."""

import base64
import json
import re
from datetime import date
from functools import cached_property
from html.parser import HTMLParser

from tests.brute_force import files
from tests.brute_force.lake import FILENAME_PATTERNS
from tests.brute_force.values import (
    capture,
    day,
    digest,
    grouped,
    number,
    select_columns,
)

MAIL_FILENAME_PATTERNS = {
    **select_columns(FILENAME_PATTERNS, "z", "facturas"),
    "nc": ["NDC*.TXT"],
    **select_columns(FILENAME_PATTERNS, "megasoft", "pedidosya"),
    "ubii": ["*DETALLES_LOTE*.XLSX", "*DETALLES_LOTE*.XLS"],
    "credicard": ["*.JSON"],
    "platco": ["*TRANSACCIONESREALIZADAS*.CSV"],
}
BUSINESS_FILE_PATTERNS = ["*.TXT", "*.XLSX", "*.XLS", "*.JSON"]
BANK_BY_SENDER = {
    "alerts@bank-a.example": "CHASE",
    "notify@bank-a.example": "CHASE",
    "avisos@bank-b.example": "WELLS_FARGO",
    "banca@bank-c.example": "BOFA",
    "servicio@bank-c.example": "BOFA",
}


def decoded(data):
    unpadded = data.rstrip("=")
    padded = unpadded + "=" * (-len(unpadded) % 4)
    is_valid = (
        re.fullmatch("[A-Za-z0-9_-]*", unpadded)
        and len(unpadded) % 4 != 1
        and data in (unpadded, padded)
    )
    return base64.urlsafe_b64decode(padded) if is_valid else None


def _json_or_none(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def flatten_payload(payload):
    root = payload | {"parts": [_json_or_none(text) for text in payload["parts"] or []]}
    nodes, stack = [], [(root, None, 0)]
    while stack:
        part, parent_no, depth = stack.pop()
        children = [
            child for child in part.get("parts") or [] if isinstance(child, dict)
        ]
        stack += [(child, len(nodes), depth + 1) for child in reversed(children)]
        body = part.get("body") or {}
        nodes.append(
            {"part_no": len(nodes), "parent_no": parent_no, "depth": depth}
            | {"mime_type": part.get("mimeType"), "filename": part.get("filename")}
            | {"attachment_id": body.get("attachmentId"), "data": body.get("data")}
        )
    return nodes


class _TextNodeParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.texts = []
        self.feed(markup)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.texts.append(data)


def extract_body(nodes):
    text_by_mime_type = {}
    for node in nodes[1:] or nodes:
        if node["data"] and decoded(node["data"]) is not None:
            text_by_mime_type.setdefault(
                node["mime_type"], decoded(node["data"]).decode(errors="replace")
            )
    if text_by_mime_type.get("text/plain", "").strip():
        return {"source": "plain", "body": text_by_mime_type["text/plain"]}
    if "text/html" not in text_by_mime_type:
        return {"source": "none", "body": ""}
    extracted_text = "\n".join(_TextNodeParser(text_by_mime_type["text/html"]).texts)
    return {"source": "html", "body": re.sub("\n\n+", "\n\n", extracted_text).strip()}


def parse_alert(bank, body, msg_date):
    def extract(pattern, group=1):
        return capture(body, "(?i)" + pattern, group)

    usd_pattern = r"\$\s*([\d,]+\.?\d*)"
    spanish_pattern = rf"^(.+?)\s+le envi[oó]\s+{usd_pattern}"
    if bank == "CHASE":
        sent_date = day(
            extract(r"Sent on\s+([a-z]{3}\s+\d{1,2},\s+\d{4})"), "%b %d, %Y"
        )
        fields = [
            extract(r"^(.+?)\s+sent you money"),
            extract(r"Amount\s*" + usd_pattern),
            sent_date,
        ]
        fields += [extract(r"Transaction number\s+(\S+)"), extract(r"Memo\s+(.+)")]
    elif bank == "WELLS_FARGO":
        fields = [
            extract(spanish_pattern),
            extract(spanish_pattern, 2),
            day(extract(r"Fecha:\s*(\d\d/\d\d/\d{4})"), "%m/%d/%Y"),
        ]
        fields += [extract(r"Confirmaci[oó]n:\s*(\S+)"), extract(r"Notas:\s*(.+)")]
    else:
        fields = [
            extract(spanish_pattern),
            extract(spanish_pattern, 2),
            msg_date,
            None,
            None,
        ]
    payer = fields[0]
    amount = number((fields[1] or "").replace(",", ""))
    if payer is None or amount is None:
        return None
    columns = ["banco", "emisor", "monto_usd", "fecha", "referencia", "memo"]
    return dict(zip(columns, [bank, payer.upper(), amount, *fields[2:]], strict=True))


def _feed_sync_property(feed):
    return cached_property(lambda self: self.synced(feed))
