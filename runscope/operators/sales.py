"""The sales CSV transform: parse lines, reject bad ones, keep the first row
per order id, name the priority, add processing days and margin.

Lines carry their file name and line number, so "first" is (file, line) order
and is decided by a partial aggregate (min of a struct) per order id: an order
id repeated many times is reduced map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.numeric import DEC2, INT_DEC, MONEY, half_up_ratio

# Header of the sales CSV files, in field order.
HEADER = (
    "Region,Country,Item Type,Sales Channel,Order Priority,Order Date,Order ID,Ship Date,"
    "Units Sold,Unit Price,Unit Cost,Total Revenue,Total Cost,Total Profit"
)
HEADER_PREFIX = "Region,Country,"
OUTPUT_HEADER = HEADER + ",Order Processing Time,Gross Margin"

FIELDS = [
    "region", "country", "item_type", "sales_channel", "order_priority", "order_date", "order_id",
    "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit",
]
TEXT_FIELDS = FIELDS[:5]
INTEGER_FIELDS = ["order_id", "units_sold"]
MONEY_FIELDS = ["unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"]
DATE_FIELDS = ["order_date", "ship_date"]
OUTPUT_COLUMNS = [*FIELDS, "order_processing_time", "gross_margin"]

# Order priority codes and their names; any other code gives ''.
PRIORITY_NAMES = {"L": "Low", "M": "Medium", "H": "High", "C": "Critical"}

DATE_FORMAT = "M/d/yyyy"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Rejection reasons, in the order rules are checked.
REASONS = ("field_count", "bad_number", "bad_date", "zero_revenue")


def strip_cr(line: Column) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def priority_name(code: Column) -> Column:
    out = F.lit("")
    for k, v in reversed(list(PRIORITY_NAMES.items())):
        out = F.when(code == F.lit(k), F.lit(v)).otherwise(out)
    return out


def _parse_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast("date"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a rejection reason (null when the line loads) for
    every non-header line of (file_name, line_no, line)."""
    text = strip_cr(F.col("line"))
    body = lines.filter(~text.startswith(HEADER_PREFIX)).withColumn("_f", F.split(text, ",", -1))
    raw = {name: F.try_element_at(F.col("_f"), F.lit(i + 1)) for i, name in enumerate(FIELDS)}
    typed = body.withColumns(
        {
            **{n: F.when(raw[n].rlike(_INTEGER), raw[n].try_cast("long")) for n in INTEGER_FIELDS},
            **{n: F.when(raw[n].rlike(_DECIMAL), raw[n].try_cast(MONEY)) for n in MONEY_FIELDS},
            **{n: _parse_date(raw[n]) for n in DATE_FIELDS},
            **{n: raw[n] for n in TEXT_FIELDS},
        }
    )
    count_ok = F.size("_f") == len(FIELDS)
    numbers_ok = F.lit(True)
    for n in INTEGER_FIELDS + MONEY_FIELDS:
        numbers_ok = numbers_ok & F.col(n).isNotNull()
    dates_ok = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    reason = (
        F.when(~count_ok, "field_count")
        .when(~numbers_ok, "bad_number")
        .when(~dates_ok, "bad_date")
        .when(F.col("total_revenue") == 0, "zero_revenue")
    )
    return typed.withColumn("reason", reason).drop("_f")


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first rule each breaks."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def first_per_order(parsed: DataFrame) -> DataFrame:
    """Loaded lines, one per order id: the first by (file_name, line_no)."""
    ok = parsed.filter(F.col("reason").isNull())
    packed = F.struct(F.col("file_name"), F.col("line_no"), *[F.col(c) for c in FIELDS if c != "order_id"])
    first = ok.groupBy("order_id").agg(F.min(packed).alias("_r"))
    return first.select(
        "order_id", F.col("_r.file_name").alias("file_name"), F.col("_r.line_no").alias("line_no"),
        *[F.col(f"_r.{c}").alias(c) for c in FIELDS if c != "order_id"],
    )


def derive(sales: DataFrame) -> DataFrame:
    """Named priority, signed processing days and margin (half up, 2 places)."""
    return sales.withColumns(
        {
            "order_priority": priority_name(F.col("order_priority")),
            "order_processing_time": F.datediff("ship_date", "order_date").cast("int"),
            "gross_margin": F.round(F.col("total_profit") / F.col("total_revenue"), 2).cast(MONEY),
        }
    )


def transform(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, rejected lines) from (file_name, line_no, line) rows. Sales keep
    `file_name` and `line_no` of the row that won, for writing per file."""
    parsed = parse_lines(lines)
    sales = derive(first_per_order(parsed))
    return sales.select(*OUTPUT_COLUMNS, "file_name", "line_no"), rejects(parsed)


SUMMARY_COLUMNS = ("region", "country", "item_type", "sales_channel", "order_priority")


def summary(sales: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Totals, margin and mean processing days of transformed orders for each
    value of each column, and for all orders. One pass: every order counts once
    for each column, and values are summed before they are shuffled."""
    groups = [F.struct(F.lit(c).alias("group_column"), F.col(c).alias("group_value")) for c in columns]
    everything = F.struct(F.lit("all").alias("group_column"), F.lit("all").alias("group_value"))
    amounts = ["total_revenue", "total_cost", "total_profit"]
    rows = sales.select("units_sold", *amounts, "order_processing_time", F.explode(F.array(*groups, everything)).alias("g"))
    sums = rows.groupBy("g.group_column", "g.group_value").agg(
        F.count("*").alias("orders"),
        F.sum("units_sold").alias("units_sold"),
        *(F.sum(c).cast(DEC2).alias(c) for c in amounts),
        F.avg("order_processing_time").alias("avg_processing_days"),
    )
    cents = lambda c: (F.col(c) * 100).cast(INT_DEC)
    return sums.select(
        "group_column", "group_value", "orders", "units_sold", *amounts,
        half_up_ratio(cents("total_profit"), cents("total_revenue")).alias("gross_margin"), "avg_processing_days",
    )


def csv_line(sales: DataFrame) -> Column:
    """A sales row as an output CSV line: text as stored, dates M/d/yyyy,
    integers plainly, money and margin with two decimals."""
    cells = []
    for c in OUTPUT_COLUMNS:
        if c in DATE_FIELDS:
            cells.append(F.date_format(c, DATE_FORMAT))
        elif c in MONEY_FIELDS or c == "gross_margin":
            cells.append(F.col(c).cast(MONEY).cast("string"))
        else:
            cells.append(F.col(c).cast("string"))
    return F.concat_ws(",", *[F.coalesce(x, F.lit("")) for x in cells])


def csv_lines(sales: DataFrame) -> DataFrame:
    """The header line and one line per sales row (in no particular order)."""
    spark = sales.sparkSession
    header = spark.createDataFrame([(OUTPUT_HEADER,)], "line string")
    return header.unionByName(sales.select(csv_line(sales).alias("line")))
