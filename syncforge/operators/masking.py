"""Stand-ins for personal texts in change messages."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncforge.specs import INT, LONG, REGISTRY

# Columns that tell who a person is, or let someone log in.
PERSONAL = {
    "dbo.Patient_Details": ["PatientID", "PatientName", "DOB"],
    "dbo.Users": ["firstName", "lastName", "email", "phoneNumber", "userName", "confirmUserName", "password", "confirmPassword"],
    "dbo.ProductAuth_Table": ["AuthKey", "MacID"],
    "dbo.AppVersionLog": ["UserName"],
    "dbo.QCIntegrationTable": ["OperatorID"],
}
_BLOCK = 64  # bytes that SHA-256 takes at once


def _names(of_topic: dict[str, list[str]]) -> Column:
    """The list of the row's topic; other topics have an empty one."""
    entries = [x for topic, names in of_topic.items() for x in (F.lit(topic), F.array(*map(F.lit, names)))]
    return F.coalesce(F.try_element_at(F.create_map(*entries), F.col("topic")), F.array().cast("array<string>"))


def registered_fields(fields: Column) -> Column:
    names = _names({topic: spec.names for topic, spec in REGISTRY.items()})
    return F.map_filter(fields, lambda name, _: F.array_contains(names, name))


def is_personal(name: Column) -> Column:
    return F.array_contains(_names(PERSONAL), name)


def stand_in(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the text: equal for equal texts, and out of reach without the secret.

    The secret is part of the query plan, so keep plans and event logs as private as the secret.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def masked_fields(fields: Column, secret: bytes) -> Column:
    """Registered fields with stand-ins for personal texts; nulls and empty texts stay as they are."""
    return F.transform_values(registered_fields(fields), lambda name, text: F.when(
        is_personal(name) & (text != ""), stand_in(text, secret)).otherwise(text))


def message_value(fields: Column) -> Column:
    """The fields as the bytes of a message: numbers and flags of integer columns unquoted, all else as text."""
    integers = _names({topic: [c for c, t in spec.columns if t in (INT, LONG)] for topic, spec in REGISTRY.items()})

    def member(entry: Column) -> Column:
        name, text = entry["key"], entry["value"]
        bare = F.array_contains(integers, name) & text.rlike(r"\A(-?(0|[1-9][0-9]*)|true|false)\z")
        quoted = F.to_json(F.create_map(name, text))
        return (F.when(text.isNull(), F.concat(F.lit('"'), name, F.lit('":null')))
                .when(bare, F.concat(F.lit('"'), name, F.lit('":'), text))
                .otherwise(F.substr(quoted, F.lit(2), F.length(quoted) - 2)))

    members = F.transform(F.map_entries(fields), member)
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).cast("binary")
