"""Channel flags from the raw offer catalog's channel-list strings.

The catalog stores lists such as ``['email', 'web']``, ``["email","mobile"]`` or ``[]``, and
also cut-off lists (``['web', 'social'``), unknown names (``sms``) and NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"^\s+|\s+$"


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def _strip_one_quote_pair(item: Column) -> Column:
    n = F.length(item)
    quoted = (n >= 2) & (
        (item.startswith("'") & item.endswith("'")) | (item.startswith('"') & item.endswith('"'))
    )
    return F.when(quoted, item.substr(F.lit(2), n - 2)).otherwise(item)


def channel_items(channels: Column) -> Column:
    """Array of the list's items, trimmed and unquoted; empty unless the list is complete."""
    s = _trim_space(channels)
    complete = F.coalesce(s.startswith("[") & s.endswith("]") & (F.length(s) >= 2), F.lit(False))
    inner = s.substr(F.lit(2), F.length(s) - 2)
    items = F.transform(F.split(inner, ","), lambda x: _strip_one_quote_pair(_trim_space(x)))
    return F.when(complete, items).otherwise(F.array().cast("array<string>"))


def has_channel(items: Column, name: str) -> Column:
    """True when ``name`` (lower case, exact) is one of the items."""
    return F.array_contains(items, F.lit(name.lower()))
