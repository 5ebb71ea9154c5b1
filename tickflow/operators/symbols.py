"""Read symbol-list lines and build the symbol table.

A symbol line is a CSV record: field 1 (zero-based) is the symbol and
field 2 the company name. A field in double quotes may hold commas, and
``""`` inside it stands for one quote. The fields are cut out with one
regular expression, so parsing stays a code-generated column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.expressions import name_or_default
from tickflow.operators.latest import latest_by_key
from tickflow.operators.quotes import data_lines

# One CSV field: a quoted field (commas allowed, "" for a quote) or a run of
# non-comma characters. The possessive repeats keep the stack flat however
# long the field is.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,]*)'
# Fields 0-2 of a CSV record: group 1 is the symbol, group 2 the name (which
# may be absent); each field must end at a comma or at the end of the line.
SYMBOL_FIELDS_PATTERN = rf"^{CSV_FIELD},({CSV_FIELD})(?:,|$)"
NAME_FIELD_PATTERN = rf"^{CSV_FIELD},{CSV_FIELD},({CSV_FIELD})(?:,|$)"
QUOTED_FIELD_PATTERN = r'^"(?:[^"]++|"")*+"$'


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and undo doubled quotes."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.rlike(QUOTED_FIELD_PATTERN), inner).otherwise(field)


def csv_symbol(line: Column) -> Column:
    """Field 1 of a CSV line, unquoted; null when the line has no field 1."""
    return F.when(
        line.rlike(SYMBOL_FIELDS_PATTERN),
        unquote_field(F.regexp_extract(line, SYMBOL_FIELDS_PATTERN, 1)),
    )


def csv_name(line: Column) -> Column:
    """Field 2 of a CSV line, unquoted; null when the line has fewer than three fields."""
    return F.when(
        line.rlike(NAME_FIELD_PATTERN),
        unquote_field(F.regexp_extract(line, NAME_FIELD_PATTERN, 1)),
    )


def _has_symbol(stock: Column) -> Column:
    return stock.isNotNull() & (stock != F.lit(""))


def parse_symbol_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(seq, stock, stock_name) per data line with a non-empty symbol.

    Names are verbatim (blanks, case, Unicode kept) and null when the line
    has no name field. Repeated lines give repeated rows.
    """
    keep = keep or []
    parsed = data_lines(lines).select(
        "seq", *keep,
        csv_symbol(F.col("line")).alias("stock"),
        csv_name(F.col("line")).alias("stock_name"),
    )
    return parsed.filter(_has_symbol(F.col("stock")))


def parse_symbols_plain_split(lines: DataFrame) -> DataFrame:
    """Symbols split at every comma, flagged where the name differs from the CSV reading.

    Both readings come from the same row, so the comparison needs no join.
    """
    fields = F.split(F.col("line"), ",", -1)
    plain_stock = F.get(fields, 1)
    plain_name = F.get(fields, 2)
    csv_stock = csv_symbol(F.col("line"))
    csv_name_col = F.when(_has_symbol(csv_stock), csv_name(F.col("line")))
    return (
        data_lines(lines)
        .select(
            "seq",
            plain_stock.alias("stock"),
            plain_name.alias("stock_name"),
            (~plain_name.eqNullSafe(csv_name_col)).alias("differs"),
        )
        .filter(_has_symbol(F.col("stock")))
    )


def latest_names(parsed: DataFrame) -> DataFrame:
    """Latest name per symbol: the row with the greatest seq wins.

    One aggregation with a partial (map-side) step, so repeated or hot
    symbols never gather in one task. The fallback name applies to the
    winning row only.
    """
    latest = latest_by_key(parsed.select("stock", "seq", "stock_name"), ["stock"], "seq")
    return latest.select(
        "stock",
        name_or_default(F.col("stock_name")).alias("stock_name"),
        F.col("seq").alias("last_seq"),
    )


def names_as_of(parsed: DataFrame, as_of_seq: float) -> DataFrame:
    """The symbol table as it stood at arrival position ``as_of_seq`` (exclusive)."""
    return latest_names(parsed.filter(F.col("seq") < F.lit(as_of_seq)))


def symbol_rename_history(parsed: DataFrame) -> DataFrame:
    """Every (symbol, name) pair with first/last arrival, line count and currency.

    Per-symbol figures come from a second aggregation over the pairs,
    joined back on the symbol, so no task holds all of one symbol's names.
    """
    pairs = (
        parsed.withColumn("stock_name", name_or_default(F.col("stock_name")))
        .groupBy("stock", "stock_name")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    per_stock = pairs.groupBy("stock").agg(
        F.count(F.lit(1)).alias("names"), F.max("last_seq").alias("_newest")
    )
    return pairs.join(per_stock, "stock").select(
        "stock", "stock_name", "first_seq", "last_seq", "lines", "names",
        (F.col("last_seq") == F.col("_newest")).alias("is_current"),
    )


def symbol_line_audit(lines: DataFrame) -> DataFrame:
    """Symbol data lines with no symbol, no name field, or an empty name."""
    stock = csv_symbol(F.col("line"))
    name = csv_name(F.col("line"))
    reason = (
        F.when(~_has_symbol(stock), F.lit("no_symbol"))
        .when(name.isNull(), F.lit("no_name"))
        .when(name == F.lit(""), F.lit("empty_name"))
    )
    return (
        data_lines(lines)
        .select("seq", "src_file", "line_no", "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
