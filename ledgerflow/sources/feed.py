"""Ingest of raw CSV drop files that arrive as text lines.

Each row of the input is one line of a file (``file_name``, ``line_number``,
``line``).  Lines are parsed with Spark's own string functions - no Python
runs per row - under the declared transaction schema:

* one trailing carriage return is removed;
* line 1 of each file is its header and yields no row;
* a line is split into comma-separated fields, where a field may be enclosed
  in double quotes and a doubled quote inside stands for one quote;
* a well-formed line has exactly 8 fields, an empty or valid ``yyyy-MM-dd``
  date, and an empty or plain decimal amount (optional minus, digits,
  optionally a dot and one or two digits) that fits decimal(10,2);
* an empty field is NULL; any other text is kept exactly as written.

Malformed lines, empty lines and repeated headers are quarantined with the
reason, their file name, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import TRANSACTION_FIELDS

# One field: a quoted run (doubled quotes inside) or unquoted text without
# commas or quotes.  Possessive quantifiers keep matching linear on long lines.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
DATA_LINE = r"\A" + ",".join([_FIELD] * len(TRANSACTION_FIELDS.fields)) + r"\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_TEXT = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
HEADER = ",".join(TRANSACTION_FIELDS.fieldNames())


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field_value(raw: Column) -> Column:
    """Unquote a raw field; empty means NULL."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.expr("substring(_raw, 2, length(_raw) - 2)"), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its parsed fields and a malformation reason.

    ``reason`` is NULL on well-formed lines.
    """
    text = lines.select("file_name", "line_number", _strip_cr(F.col("line")).alias("text"))
    body = text.where(F.col("line_number") != 1)
    names = TRANSACTION_FIELDS.fieldNames()
    parsed = body.withColumn("_shape_ok", F.col("text").rlike(DATA_LINE))
    for i, name in enumerate(names, start=1):
        parsed = (parsed.withColumn("_raw", F.regexp_extract(F.col("text"), DATA_LINE, i))
                  .withColumn(f"_f_{name}", _field_value(F.col("_raw"))))
    parsed = parsed.drop("_raw")
    date_text, amount_text = F.col("_f_transaction_date"), F.col("_f_amount")
    date_value = F.try_to_date(date_text, "yyyy-MM-dd")
    amount_value = amount_text.try_cast("decimal(10,2)")
    reason = (F.when(F.col("text") == "", "empty line")
              .when(F.col("text") == HEADER, "repeated header")
              .when(~F.col("_shape_ok"), "field count or quoting")
              .when(date_text.isNotNull() & (~date_text.rlike(DATE_TEXT) | date_value.isNull()), "bad date")
              .when(amount_text.isNotNull() & (~amount_text.rlike(AMOUNT_TEXT) | amount_value.isNull()),
                    "bad amount"))
    typed = [F.col(f"_f_{f.name}").cast(f.dataType).alias(f.name) if f.name not in ("transaction_date", "amount")
             else None for f in TRANSACTION_FIELDS.fields]
    typed[names.index("transaction_date")] = date_value.alias("transaction_date")
    typed[names.index("amount")] = amount_value.alias("amount")
    return parsed.select(*typed, "file_name", "line_number", "text", reason.alias("reason"))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Typed transaction rows of the well-formed lines."""
    return parsed.where(F.col("reason").isNull()).select(*TRANSACTION_FIELDS.fieldNames(), "file_name",
                                                         "line_number")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their reason and original text."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number",
                                                            F.col("text").alias("line"), "reason")
