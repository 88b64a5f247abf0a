"""Write clean CSV exports of the customer and monthly tables.

Cleaning keeps every row and every value; it only normalises how values are
written: decimals in plain notation without trailing fractional zeros
(100.00 as 100, 7.50 as 7.5), integers in plain digits, dates as
YYYY-MM-DD, NULL as an empty field, text unchanged (blanks and case kept).
Files have a header line and LF line endings, and fields holding a comma, a
quote or a line break are quoted with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    # Keep edge blanks: the writer trims them unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_decimal(c: Column) -> Column:
    """Decimal as text without trailing fractional zeros, and without the point if nothing follows."""
    text = c.cast("string")
    return F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")) \
        .otherwise(text)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as the text written to the file (NULL stays NULL)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            cols.append(plain_decimal(c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_clean_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as clean CSV files into folder `path`; return the text of each field as written.

    NULL is written as an empty field and an empty string as `""`, so the
    two stay apart in the file.
    """
    text = as_text(df)
    text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return text
