"""JSON message codec and value typing, as Spark column expressions.

Messages carry one flat JSON object per row.  Decoding keeps every member
as text in a ``map<string,string>``: a string member gives its text, a
number or boolean its JSON text, JSON null a null entry, and a member that
is not in the object no entry at all, so absent and null stay apart.
Typing then turns map entries into the registered column types.  All of it
stays in the JVM (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncforge.specs import INT, LONG, STR, TS, TableSpec

# JSON white space, allowed around the object.
_JSON_SPACE = " \t\r\n"
# Integer text: optional minus sign and digits only.
_INTEGER_TEXT = r"\A-?[0-9]+\z"
# ISO-8601 wall time: date, optionally T or one space and hh:mm[:ss[.f{1,6}]].
_ISO_WALL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


def _parsed(text: Column) -> Column:
    """The text parsed as the first of two array elements, for :func:`_whole_object`."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"last":"1"}]')), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _whole_object(parsed: Column) -> Column:
    """The member map of a parsed text that is exactly one JSON object, else null.

    Anything after a complete object would end the array early or add elements to it.
    """
    last = F.create_map(F.lit("last"), F.lit("1"))
    whole = (F.size(parsed) == 2) & (F.map_entries(F.get(parsed, F.lit(1))) == F.map_entries(last))
    return F.when(whole, F.get(parsed, F.lit(0)))


# What every member whose value is a fraction or has an exponent matches (and some strings), and each number
# outside strings with what precedes it.  Texts have fewer colons than quotes, so the first is found faster from there.
_FRACTION = r':(?<=["\s]:)\s*+-?+[0-9]++[.eE]'
_NUMBERS = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _as_written(members: Column, quoted: Column) -> Column:
    """The members with fractions as the text has them (``1.50``, ``1e3``), where the parser would write them anew.

    ``quoted`` has the members of the text with its numbers quoted; lists and
    objects stay as they were parsed first.
    """
    nested = lambda value: value.startswith("[") | value.startswith("{")
    return F.map_zip_with(members, quoted, lambda _, first, again: F.when(nested(first), first).otherwise(again))


def _object_shaped(text: Column) -> Column:
    """The text, white space trimmed, starts with ``{`` and ends with ``}``."""
    core = F.btrim(text, F.lit(_JSON_SPACE))
    return (text.startswith("{") & text.endswith("}")) | (core.startswith("{") & core.endswith("}"))


def _with(value: Column, build) -> Column:
    """What ``build`` makes of the value, which is computed once however often ``build`` uses it."""
    return F.get(F.transform(F.array(value), build), F.lit(0))


def with_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``valid`` and ``fields``, parsing each value exactly once (and again if it has fractions, as few do).

    Catalyst would inline plain column aliases into every reference, and into
    filters pushed below them.  A one-element ``inline`` generator makes the
    columns real attributes.  It copies the row, so one does all the work.
    """
    text = F.col(value_col).cast("string")
    sound = F.is_valid_utf8(text) & _object_shaped(text)
    quoted = _parsed(F.regexp_replace(text, _NUMBERS, '$1"$2"'))
    fields = lambda members: F.when(members.isNotNull() & text.rlike(_FRACTION),
                                    _as_written(members, _with(quoted, _whole_object))).otherwise(members)
    members = F.transform(F.array(_parsed(text)), lambda parsed: F.when(sound, _whole_object(parsed)))
    return df.select("*", F.inline(F.transform(members, lambda m: F.struct(m.isNotNull().alias("valid"), fields(m).alias("fields")))))


def present(fields: Column, name: str) -> Column:
    """True when the member exists in the object (even as JSON null)."""
    return F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))


def field_text(fields: Column, name: str) -> Column:
    """The member's text (null when absent or JSON null)."""
    return fields.getItem(name)


def to_integer(text: Column, sql_type: str = LONG) -> Column:
    """Integer typing: integer text gives the number, true/false give 1/0."""
    return (F.when(text.rlike(_INTEGER_TEXT), text.try_cast(sql_type))
            .when(text == "true", F.lit(1).cast(sql_type))
            .when(text == "false", F.lit(0).cast(sql_type)))


def to_wall_time(text: Column) -> Column:
    """Parse ISO-8601 wall-time text; anything else (or an impossible date) is null."""
    return F.when(text.rlike(_ISO_WALL_TIME), text.try_cast(TS))


def typed(fields: Column, name: str, sql_type: str) -> Column:
    """The typed value of member ``name`` under the registry's typing rules."""
    text = fields.getItem(name)
    if sql_type in (LONG, INT):
        return to_integer(text, sql_type)
    if sql_type == TS:
        return to_wall_time(text)
    if sql_type == STR:
        return text
    raise ValueError(f"unsupported registry type {sql_type}")


def typed_columns(spec: TableSpec, fields: Column | None = None) -> list[Column]:
    """All registered columns of ``spec``, typed, in registered order."""
    fields = F.col("fields") if fields is None else fields
    return [typed(fields, c, t).alias(c) for c, t in spec.columns]


def iso_text(ts: Column) -> Column:
    """Format a wall time as ``yyyy-mm-ddThh:mm:ss[.ffffff]``.

    Six fraction digits appear only when the microsecond is non-zero; the
    zone-less value is formatted as is.
    """
    s = ts.cast("string")
    head = F.regexp_replace(F.substring(s, 1, 19), " ", "T")
    frac = F.rpad(F.substring_index(s, ".", -1), 6, "0")
    return F.when(ts.isNull(), F.lit(None).cast("string")) \
        .when(F.length(s) <= 19, head) \
        .otherwise(F.concat(head, F.lit("."), frac))


def to_json_object(*members: Column | str) -> Column:
    """JSON object of the given columns, with explicit nulls."""
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def encode_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON object of the given columns: explicit nulls, ISO wall times."""
    columns = columns if columns is not None else df.columns
    types = dict(df.dtypes)
    members = [
        (iso_text(F.col(c)) if types[c] in ("timestamp_ntz", "timestamp") else F.col(c)).alias(c)
        for c in columns
    ]
    return to_json_object(*members)
