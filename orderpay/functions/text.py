"""Text helpers: counting fields of ';'-separated lines and printing doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_csv_fields(line: Column) -> Column:
    """Number of ';'-separated fields, where double quotes protect ';'.

    Quoted segments are removed first, then the remaining separators counted;
    both steps are linear in the line length.
    """
    bare = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ";", "")) + 1


def double_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, without exponent.

    Spark prints doubles in shortest form but switches to an exponent for large
    and small magnitudes ('1.9999999998E8'); there the point is moved within the
    digits instead ('199999999.98'), so none is lost.
    """
    text = value.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(text, r"([\d.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole = F.concat(F.substring(F.rpad(digits, 400, "0"), F.lit(1), power + 1), F.lit("."))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).when(power < 0, small).otherwise(large)
