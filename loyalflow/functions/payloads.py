"""Parsing Python-style dict literals in the event log's ``value`` column.

Payloads look like ``{'offer_id': 3100097075594, 'reward': 5, 'auto_applied': True}`` or
``{'amount': 13.780000000000001}``. Whether one is complete is decided by its shape alone: the
whole text must be one dict literal, whatever its keys and values are. Its fields are then read
as JSON after a rewrite of what the two notations write differently. The rewrite also touches
text inside quotes, which is harmless because no text field is read. Everything runs in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_FIELDS = "offer_id bigint, amount double, reward int"

NESTING = 4  # levels of lists, tuples and dicts that a payload may have

_NUMBER = r"-?\d++(?:\.\d*+)?(?:[eE][-+]?\d++)?"
_CONSTANT = r"\b(?:None|True|False)\b"
_TEXT = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_CONTAINER = r"\[(?:0(?:,0)*+,?)?\]|\((?:0(?:,0)*+,?)?\)|\{(?:0:0(?:,0:0)*+,?)?\}"
_USUAL = rf"^\{{(?:'\w++': (?:{_NUMBER}|None|True|False)(?:, (?=')|(?=\}})))*+\}}$"


def is_dict_literal(value: Column) -> Column:
    """True if the whole text is one complete dict literal; NULL for NULL.

    Texts, numbers and constants become 0, then each container of such items becomes 0, from
    the inside out. A complete literal ends as a single 0.
    """
    folded = F.regexp_replace(F.regexp_replace(value, rf"(?s){_TEXT}|{_NUMBER}|{_CONSTANT}", "0"), r"\s+", "")
    begins = folded.startswith("{")
    for _ in range(NESTING):
        folded = F.regexp_replace(folded, _CONTAINER, "0")
    return F.when(F.regexp_like(value, F.lit(_USUAL)), F.lit(True)).otherwise(begins & (folded == "0"))


def python_literal_to_json(value: Column) -> Column:
    out = F.regexp_replace(value, r"\bNone\b", "null")
    out = F.regexp_replace(out, r"\bTrue\b", "true")
    out = F.regexp_replace(out, r"\bFalse\b", "false")
    out = F.translate(out, "()", "[]")
    return F.regexp_replace(out, r",\s*([}\]])", "$1")


def parse_payload(value: Column, fields: str = PAYLOAD_FIELDS) -> Column:
    """Struct of the requested fields plus ``is_malformed``.

    ``is_malformed`` is true when the value is NULL or is not one complete dict literal; its
    fields are then NULL. Absent keys, ``None`` and values of another type give a NULL field
    and leave the others as they are; other keys are ignored.
    """
    wanted = [part.strip().split(" ") for part in fields.split(",")]
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    parsed = F.from_json(python_literal_to_json(value), ", ".join(f"{name} string" for name, _ in wanted), options)
    complete = F.coalesce(is_dict_literal(value), F.lit(False))
    return F.struct(
        *[F.when(complete, parsed[name].try_cast(kind)).alias(name) for name, kind in wanted],
        (~complete).alias("is_malformed"),
    )
