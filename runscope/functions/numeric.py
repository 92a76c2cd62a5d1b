"""Exact decimal arithmetic on columns.

Telemetry arrives as doubles that carry at most two decimals (milliseconds with
hundredths). Averages, totals and costs in reports must be exact and rounded
half to even, so values are moved into integral decimals (hundredths), summed
there, and divided once with explicit rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide enough for sums of billions of millisecond values in hundredths.
INT_DEC = DecimalType(38, 0)
MONEY = DecimalType(18, 2)
DEC2 = DecimalType(38, 2)

# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str, scale: int = 2) -> Column:
    """The decimal value a double was written as (shortest round-trip text)."""
    return col_(c).cast(DecimalType(38 - 18 + scale, scale))


def hundredths(c: Column | str) -> Column:
    """Integral number of hundredths of a value with at most two decimals."""
    return (exact(c, 2) * F.lit(100)).cast(INT_DEC)


def trunc_ms(c: Column | str) -> Column:
    """Drops the fraction toward zero, keeping the value exact."""
    return exact(c, 2).cast("long").cast(INT_DEC)


def latency(round_trip: Column | str = "round_trip_time", runtime: Column | str = "runtime") -> Column:
    """Round trip seen by the caller minus the function's runtime truncated to whole ms."""
    return (exact(round_trip, 2) - trunc_ms(runtime)).cast(DEC2)


def half_even_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half to even to an integer; num, den integral, den > 0."""
    num = num.cast(INT_DEC)
    den = den.cast(INT_DEC)
    rem = F.pmod(num, den)
    q = ((num - rem) / den).cast(INT_DEC)
    twice = rem * F.lit(2)
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast(INT_DEC)).otherwise(
        (q + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast(INT_DEC)
    )


def scaled(units: Column, scale: int) -> Column:
    """An integral count of 10^-scale units as a decimal(38, scale)."""
    return (units.cast(INT_DEC) * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(38, scale))


def half_even_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den, both integral, rounded half to even to `scale` places."""
    factor = F.lit(10**scale).cast(INT_DEC)
    return scaled(half_even_quotient(num.cast(INT_DEC) * factor, den), scale)


def half_up_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den, both integral and of any sign, rounded half away from zero to
    `scale` places; null if den is 0."""
    size = F.abs(den).cast(INT_DEC)
    twice = (F.abs(num).cast(INT_DEC) * F.lit(2 * 10**scale)).cast(INT_DEC) + size
    whole = ((twice - F.pmod(twice, size * 2)) / F.nullif(size * 2, F.lit(0))).cast(INT_DEC)
    return scaled(F.when((num < 0) != (den < 0), -whole).otherwise(whole), scale)


def exact_mean(sum_hundredths: Column, count: Column, scale: int = 2) -> Column:
    """Mean of 2-decimal values from their sum in hundredths and their count."""
    return half_even_ratio(sum_hundredths, count * F.lit(100), scale)


def avg_exact(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: exact mean of a 2-decimal column, rounded half to even; null if no value."""
    v = hundredths(c)
    return exact_mean(F.sum(v), F.count(v), scale)


def parse_number(text: Column | str) -> Column:
    """Number written as text ('12', '12.0', ' 3 '), else null ('', 'n/a')."""
    t = F.trim(col_(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_number_text(text: Column | str) -> Column:
    return F.trim(col_(text)).rlike(NUMBER_PATTERN)


def price_gb_seconds_units(runtime_hundredths: Column, memory_mb: Column, price_units: int = 1667) -> Column:
    """Cost of one run in 1e-16 dollars: runtime/1000 s x price (1e-8 $) x MB/1000."""
    return runtime_hundredths * memory_mb.cast(INT_DEC) * F.lit(price_units)


def round_binary(x: Column, places: int) -> Column:
    """A double rounded half to even on its exact binary value, as a program
    computing in floating point rounds it (2.675 is stored as 2.67499999...
    and rounds down; 679.125 is exact and rounds to even).

    |x| is written exactly as M / 2^k with an integer M < 2^53 (scaling by a
    power of two is exact), and M * 10^places / 2^k is divided with half-even
    rounding in integral decimals. Values of 2^53 and more are integers
    already; values below 2^-10 fall back to rounding their decimal text."""
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax))
    e = (
        F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1)
        .when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1)
        .otherwise(e0)
    )
    k = (F.lit(52) - e).cast("int")
    m = (ax * F.pow(F.lit(2.0), k)).cast(INT_DEC)
    den = F.call_function("shiftleft", F.lit(1).cast("long"), k).cast(INT_DEC)
    q = half_even_quotient(m * F.lit(10**places).cast(INT_DEC), den)
    exact = (F.signum(x) * q.cast("double")) / F.lit(float(10**places))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(ax == 0, x)
        .when(ax >= F.lit(float(2**53)), x)
        .when(ax < F.lit(2.0**-10), F.bround(x, places))
        .otherwise(exact)
    )
