"""Reference implementations for bulk loads, recovery and merges."""

import json
import math
import re
from datetime import datetime

from tests.brute_force import files
from tests.brute_force.values import (
    day,
    grouped,
    number,
    total,
)

INVOICE_KEY = ["serial_impresora", "num_documento"]
ORDER_COLUMNS = (
    """id_local nro_pedido fecha_pedido estado_pedido tiene_reclamos es_pagadero pagado
                   total_pedido comision monto_pago etiqueta filename""".split()
)


class _RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_instant(text):
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.tzinfo and "T" in text else None


def _cast_value(value, kind):
    if isinstance(value, bool):
        return json.dumps(value) if kind == "string" else None
    if isinstance(value, _RawJsonNumber):
        return {
            "string": str(value),
            "double": None if math.isinf(float(value)) else float(value),
        }.get(kind)
    if not isinstance(value, str):
        return None
    if kind == "date":
        return day(value, "%Y-%m-%d") if len(value) == 10 else None
    return {"string": str, "double": number, "timestamp": _parse_instant}[kind](value)
