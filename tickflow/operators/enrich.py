"""Name quotes from the symbol feed.

Two readings of the symbol feed:

* current names (:func:`enrich_quotes`): every quote takes the newest name
  of its symbol, the table a batch backfill uses;
* names as of arrival (:func:`enrich_as_of_arrival`): each quote takes the
  name of the latest symbol line that arrived before it, as the live job
  sees it. This is an as-of join, done as an equi-join on the symbol plus
  a range test on ``seq`` against the interval during which each symbol
  line was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.expressions import name_or_default
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup_join
from tickflow.operators.scans import Measure, block_width, running_aggregates

ENRICHED_COLUMNS = [
    "seq", "date", "open", "high", "low", "close", "adj_close", "volume", "stock", "stock_name",
]


def enrich_quotes(
    quotes: DataFrame, names: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner join of typed quotes with the current symbol table (exact symbol text)."""
    table = names.select("stock", "stock_name")
    return lookup_join(quotes, table, ["stock"], "inner", max_broadcast_rows)


def name_intervals(parsed_symbols: DataFrame, width: int | None = None) -> DataFrame:
    """Per symbol line: the seq range (from_seq, to_seq) during which its name is current.

    ``to_seq`` is the next line of the same symbol: the smallest seq among
    the symbol's later lines, taken as a running minimum in descending seq
    order by the two-level scan, so even a symbol listed over and over is
    spread over blocks of ``width`` seq values.
    """
    lines = parsed_symbols.select(
        "stock", "seq", name_or_default(F.col("stock_name")).alias("stock_name"),
        (-F.col("seq")).alias("_desc"),
    )
    width = width or block_width(lines, "seq")
    nexts = running_aggregates(
        lines,
        group=["stock"],
        order=["_desc"],
        buckets=[F.floor(F.col("_desc") / F.lit(width))],
        measures=[Measure("to_seq", "min", "seq")],
        exclusive=True,
    )
    return nexts.select("stock", F.col("seq").alias("from_seq"), "to_seq", "stock_name")


def enrich_as_of_arrival(
    quotes: DataFrame,
    parsed_symbols: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    width: int | None = None,
) -> DataFrame:
    """Give each quote the name current when it arrived; drop quotes listed later.

    A quote matches the one interval with ``from_seq < seq`` and
    ``seq < to_seq`` (open-ended for the latest line), so the join never
    multiplies rows. Extra quote columns are carried through.
    """
    intervals = name_intervals(parsed_symbols, width)
    q = quotes.alias("q")
    s = intervals.alias("s")
    cond = (
        (F.col("q.stock") == F.col("s.stock"))
        & (F.col("s.from_seq") < F.col("q.seq"))
        & (F.col("s.to_seq").isNull() | (F.col("q.seq") < F.col("s.to_seq")))
    )
    # One interval per symbol line: size-check the lines, not the windowed intervals.
    right = F.broadcast(s) if fits_broadcast(parsed_symbols, max_broadcast_rows) else s
    joined = q.join(right, cond, "inner")
    return joined.select(*[F.col(f"q.{c}") for c in quotes.columns], F.col("s.stock_name"))


def carry_names(
    quotes: DataFrame, parsed_symbols: DataFrame, width: int, one_block: bool = False
) -> DataFrame:
    """The rows of :func:`enrich_as_of_arrival`, with each name carried forward to the quotes after it.

    One pass in arrival order over both feeds, whose cost doesn't depend on how often
    a symbol is renamed. It moves every quote to its symbol's block of ``width`` seq
    values, so for few renames the join is faster. ``one_block`` suits a micro-batch.
    """
    lines = parsed_symbols.select("stock", "seq", name_or_default(F.col("stock_name")).alias("_name"))
    both = quotes.withColumn("_quote", F.lit(True)).unionByName(lines, allowMissingColumns=True)
    carried = running_aggregates(
        both,
        group=["stock"],
        order=["seq"],
        buckets=[F.floor(F.col("seq") / F.lit(width))],
        measures=[Measure("stock_name", "last", "_name")],
        one_block=one_block,
    )
    return carried.filter("_quote AND stock_name IS NOT NULL").select(*quotes.columns, "stock_name")


def name_arrived_quotes(feed: DataFrame) -> DataFrame:
    """Both feeds' topic records in arrival order -> typed quotes with names, by topic offset."""
    quotes = qu.valid_quotes(feed.filter("feed = 'quotes'"), keep=["offset"])
    symbols = sy.parse_symbol_lines(feed.filter("feed = 'symbols'"))
    named = enrich_as_of_arrival(quotes, symbols)
    return named.select("offset", *qu.QUOTE_COLUMNS, "stock_name")


def unknown_symbol_quotes(quotes: DataFrame, parsed_symbols: DataFrame) -> DataFrame:
    """Quotes whose symbol text never appears in the symbol feed, per symbol."""
    listed = parsed_symbols.select("stock").distinct()
    lost = lookup_join(quotes, listed, ["stock"], "left_anti")
    return lost.groupBy("stock").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def quotes_before_symbol(quotes: DataFrame, parsed_symbols: DataFrame) -> DataFrame:
    """Quotes that arrived before their symbol's first line, per symbol."""
    first = parsed_symbols.groupBy("stock").agg(F.min("seq").alias("first_symbol_seq"))
    joined = lookup_join(quotes, first, ["stock"], "inner")
    early = joined.filter(F.col("seq") < F.col("first_symbol_seq"))
    return early.groupBy("stock", "first_symbol_seq").agg(
        F.count(F.lit(1)).alias("dropped_quotes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


__all__ = [
    "ENRICHED_COLUMNS",
    "carry_names",
    "enrich_as_of_arrival",
    "enrich_quotes",
    "name_arrived_quotes",
    "name_intervals",
    "quotes_before_symbol",
    "unknown_symbol_quotes",
]
