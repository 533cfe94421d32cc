"""Operators over landed text lines: integer lines and colon-separated item lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import split_fields
from ..functions.numbers import NUMBER_TEXT, parse_number_text, text_to_int, trim_blanks
from ..schema import DESCRIPTION_MAX_CHARS, INT32_MAX, INT32_MIN, ITEM_COLUMNS, NAME_MAX_CHARS

LINE_KEY = ["file_name", "line_no"]
ITEM_LINE_FIELDS = 6


def one_per_line(lines: DataFrame) -> DataFrame:
    """Rows equal in (file_name, line_no) are whole copies of one line (a file landing twice); keep one."""
    return lines.distinct()


def integer_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line with ``as_int``, its lenient 32-bit integer reading (null for junk)."""
    return one_per_line(lines).select(*LINE_KEY, "value", text_to_int(F.col("value")).alias("as_int"))


def number_file_totals(lines: DataFrame) -> DataFrame:
    """Per landed file: distinct lines, sum of its integers (64-bit) and ignored lines."""
    ints = integer_lines(lines)
    return ints.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("as_int").cast("bigint")), F.lit(0)).cast("bigint").alias("file_sum"),
        F.count_if(F.col("as_int").isNull()).alias("ignored"),
    )


def split_item_lines(lines: DataFrame) -> DataFrame:
    """Each distinct item line cut at every colon, with the number of fields."""
    fields = split_fields(F.col("value"))
    return one_per_line(lines).select(*LINE_KEY, fields.alias("fields"), F.size(fields).cast("int").alias("field_count"))


_ID_TEXT = r"^[+-]?[0-9]+\z"


def _id_value(text):
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    digits_ok = trimmed.rlike(_ID_TEXT)
    value = F.when(digits_ok & (F.length(F.regexp_replace(trimmed, r"^[+-]?0*", "")) <= 11), trimmed.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def _field(i: int):
    return F.get(F.col("_parts"), i)


def _number_ok(text):
    return F.coalesce(trim_blanks(text).rlike(NUMBER_TEXT), F.lit(False))


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Colon-separated lines read as six typed item fields, or rejected with the first reason:
    field_count, id_invalid, price_invalid, tax_invalid, total_invalid."""
    parts = split_fields(F.col("value"))
    base = one_per_line(lines).select(*LINE_KEY, parts.alias("_parts"))
    item_id = _id_value(_field(0))
    reason = (
        F.when(F.size("_parts") != ITEM_LINE_FIELDS, F.lit("field_count"))
        .when(item_id.isNull(), F.lit("id_invalid"))
        .when(~_number_ok(_field(3)), F.lit("price_invalid"))
        .when(~_number_ok(_field(4)), F.lit("tax_invalid"))
        .when(~_number_ok(_field(5)), F.lit("total_invalid"))
    )
    parsed = base.select(*LINE_KEY, "_parts", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        *LINE_KEY,
        ok.alias("accepted"),
        "reject_reason",
        F.when(ok, item_id).alias("item_id"),
        F.when(ok, _field(1)).alias("item_name"),
        F.when(ok, _field(2)).alias("description"),
        F.when(ok, parse_number_text(_field(3)).cast("float")).alias("price"),
        F.when(ok, parse_number_text(_field(4)).cast("float")).alias("tax"),
        F.when(ok, parse_number_text(_field(5)).cast("float")).alias("tax_with_price"),
    )


def line_rejections_by_file(lines: DataFrame) -> DataFrame:
    """Per landed file and rejection reason: rejected lines and the file's distinct lines."""
    parsed = parse_item_lines(lines)
    per_file = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_lines"))
    rejected = parsed.where(~F.col("accepted")).groupBy("file_name", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    return rejected.join(per_file, "file_name").select("file_name", "reject_reason", "lines", "file_lines")


def broken_rule() -> Column:
    """The first rule of the catalog table's columns that a parsed line breaks, else null."""
    return (
        F.when(F.coalesce(F.length("item_name"), F.lit(0)) == 0, F.lit("name_missing"))
        .when(F.char_length("item_name") > NAME_MAX_CHARS, F.lit("name_too_long"))
        .when(F.coalesce(F.char_length("description") > DESCRIPTION_MAX_CHARS, F.lit(False)), F.lit("description_too_long"))
        .when(F.col("price").isNull() | F.isnan("price"), F.lit("price_missing"))
        .when(~F.col("item_id").between(1, INT32_MAX), F.lit("id_out_of_range"))
    )


def enforce_constraints(parsed: DataFrame, catalog: DataFrame, width: int | None = None) -> DataFrame:
    """Check accepted parsed lines against the catalog table's constraints, first broken rule:
    name_missing, name_too_long, description_too_long, price_missing, id_out_of_range,
    duplicate_key (the id is already in the catalog, or an earlier accepted line has it)."""
    accepted = parsed.where("accepted")
    checked = accepted.select(*LINE_KEY, "item_id", broken_rule().alias("_pre"))
    in_catalog = catalog.select("item_id").distinct().withColumn("_in_catalog", F.lit(True))
    checked = checked.join(in_catalog, "item_id", "left")
    # An earlier line (by file_name, line_no) holding the same id and passing every other rule
    # makes this one a duplicate. Passing lines of an id that is not in the catalog are ranked
    # by position; only the first of each id is stored.
    candidates = checked.where(F.col("_pre").isNull() & F.col("_in_catalog").isNull())
    first = candidates.groupBy("item_id").agg(F.min(F.struct(*LINE_KEY)).alias("_first"))
    checked = checked.join(first, "item_id", "left")
    is_first = (F.col("_first.file_name") == F.col("file_name")) & (F.col("_first.line_no") == F.col("line_no"))
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_in_catalog").isNotNull(), F.lit("duplicate_key")).when(~is_first, F.lit("duplicate_key")),
    )
    return checked.select(*LINE_KEY, "item_id", reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def items_to_load(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items that parsed lines put into the catalog, and the lines set aside with their reason.

    Per id the last good line counts, by file name and line number, so the order of reading doesn't matter."""
    checked = parsed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(F.col("accepted"), broken_rule())))
    good = checked.where(F.col("reject_reason").isNull())
    last = good.groupBy("item_id").agg(F.max_by(F.struct(*ITEM_COLUMNS), F.struct(*LINE_KEY)).alias("_item"))
    return last.select("_item.*"), checked.where(F.col("reject_reason").isNotNull()).select(*LINE_KEY, "reject_reason")


def item_line_records(lines: DataFrame) -> DataFrame:
    """Parsed lines with the six item fields under their stored names (accepted rows only)."""
    return parse_item_lines(lines).where("accepted").select(*LINE_KEY, *ITEM_COLUMNS)


# Reference SQL (DuckDB dialect over tables registered under their names), used by the tests.

NUMBER_FILE_TOTALS_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, value FROM number_lines),
     t AS (SELECT file_name, regexp_replace(value, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS v FROM l),
     p AS (SELECT file_name,
                  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)', 1) AS HUGEINT) END AS whole
           FROM t)
SELECT file_name, COUNT(*) AS lines,
       COALESCE(SUM(CASE WHEN whole BETWEEN -2147483648 AND 2147483647 THEN whole END), 0)::BIGINT AS file_sum,
       COUNT(*) FILTER (WHERE whole IS NULL OR whole NOT BETWEEN -2147483648 AND 2147483647) AS ignored
FROM p GROUP BY file_name
"""
