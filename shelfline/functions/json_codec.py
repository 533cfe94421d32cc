"""Item JSON decoding and encoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import ITEM_COLUMNS

_DECODE_SCHEMA = (
    "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, "
    "tax_with_price FLOAT, _corrupt STRING"
)
_REST_SCHEMA = _DECODE_SCHEMA.removeprefix("item_id BIGINT, ")
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

FLOAT_MEMBERS = ["price", "tax", "tax_with_price"]
TEXT_MEMBERS = ["item_name", "description"]

# Spellings of infinity the JSON reader accepts beyond the two a float member may carry
# ("Infinity", "-Infinity"); such strings are wrong-kind values.
_EXTRA_INFINITY = r"^(\+INF|-INF|INF|\+Infinity)$"


def _member_kind(text: Column, member: str) -> Column:
    """Type name of one member ("STRING", "OBJECT<...>", ...) read through a variant."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{member}", "variant"))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object. The reader stops at the closing brace. If that is not plainly
    the end of the text, as the first brace that closes anything, the text is also read as a list's first
    element: anything after the object changes the list's length."""
    plain_end = text.rlike(r"^[^}]*\}[ \t\r\n]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(F.lit(1))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]"))).eqNullSafe(F.lit(2))
    return F.json_object_keys(text).isNotNull() & F.when(plain_end, F.lit(True)).otherwise(alone & followed)


def _has_wide_id_only(text: Column) -> Column:
    """True when the reader's only complaint is an integer id beyond 64 bits, which is null, not corrupt."""
    wide = F.get_json_object(text, "$.item_id").rlike(r"^-?[0-9]{19,}\z") & ~_member_kind(text, "item_id").eqNullSafe(F.lit("STRING"))
    return F.coalesce(wide & F.from_json(text, _REST_SCHEMA, _DECODE_OPTIONS)["_corrupt"].isNull(), F.lit(False))


def decode_item(text: Column) -> Column:
    """Decode item JSON text into a struct of the six item fields plus two flags.

    Returns a struct with ``decodable`` (the text is a JSON object), the six fields and
    ``corrupt`` (a named member holds a value of the wrong kind, or the text is not an object).
    Fields of a non-object are null. A wrong-kind member decodes to null; other members are
    unaffected. Text members take a JSON string, or the literal text of a number or boolean.
    """
    parsed = F.from_json(text, _DECODE_SCHEMA, _DECODE_OPTIONS)
    is_object = is_json_object(text)
    fields = {}
    wrong_kind = []
    for name in ITEM_COLUMNS:
        raw = parsed[name]
        if name in TEXT_MEMBERS:
            nested = F.when(
                F.substring(raw, 1, 1).isin("{", "["),
                F.coalesce(_member_kind(text, name).rlike("^(OBJECT|ARRAY)"), F.lit(False)),
            ).otherwise(F.lit(False))
            fields[name] = F.when(nested, F.lit(None).cast("string")).otherwise(raw)
            wrong_kind.append(nested)
        elif name in FLOAT_MEMBERS:
            bad_inf = F.when(
                F.isnan(raw) | ~F.abs(raw).eqNullSafe(F.lit(float("inf"))), F.lit(False)
            ).otherwise(F.coalesce(F.get_json_object(text, f"$.{name}").rlike(_EXTRA_INFINITY), F.lit(False)))
            fields[name] = F.when(bad_inf, F.lit(None).cast("float")).otherwise(raw)
            wrong_kind.append(bad_inf)
        else:
            fields[name] = raw
    corrupt = (
        F.coalesce(F.length(text) > 0, F.lit(False))
        & (~is_object | F.when(parsed["_corrupt"].isNotNull(), ~_has_wide_id_only(text)).otherwise(F.lit(False)) | F.greatest(*wrong_kind))
    )
    out = [is_object.alias("decodable")]
    for name in ITEM_COLUMNS:
        out.append(F.when(is_object, fields[name]).alias(name))
    out.append(corrupt.alias("corrupt"))
    return F.struct(*out)


def encode_item(*cols: Column | str) -> Column:
    """JSON text of the six item columns; null columns are written as JSON null, never omitted."""
    if not cols:
        cols = tuple(ITEM_COLUMNS)
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
