"""Structured attributes parsed from free-text product descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Colour words recognised in descriptions (upper case).
COLOURS = [
    "BLACK", "BLUE", "BROWN", "CREAM", "GOLD", "GREEN", "GREY", "IVORY", "ORANGE", "PINK",
    "PURPLE", "RED", "SILVER", "TEAL", "WHITE", "YELLOW", "PASTEL",
]
# Pack words and the number of pieces they stand for.
_DOZEN = {"½ DOZEN": 6, "HALF DOZEN": 6, "DOZEN": 12}


def parse_descriptions(raw: DataFrame) -> DataFrame:
    """One row per distinct (stock_code, description): pack size, colour, product type.

    - ``pack_size``: n from 'SET OF n' / 'PACK OF n' / 'BOX OF n', 6 for a
      half dozen, 12 for a dozen, else 1;
    - ``colour``: the first colour word, or null;
    - ``product_type``: the last word, for instance 'CLOCK' or 'TIN'.
    """
    text = F.upper(F.trim(F.regexp_replace(F.col("description"), r"\s+", " ")))
    pairs = raw.where(F.col("description").isNotNull() & (F.trim("description") != "")).select(
        "stock_code", "description", text.alias("_t")
    ).distinct()
    of_n = F.regexp_extract("_t", r"(?:SET|PACK|BOX) OF ([0-9]+)", 1)
    dozen = F.when(F.col("_t").rlike("(½|HALF) DOZEN"), F.lit(_DOZEN["½ DOZEN"])).when(
        F.col("_t").rlike(r"\bDOZEN\b"), F.lit(_DOZEN["DOZEN"]))
    pack = F.coalesce(F.when(of_n != "", of_n.try_cast("int")), dozen, F.lit(1))
    colour_re = r"\b(" + "|".join(COLOURS) + r")\b"
    colour = F.regexp_extract("_t", colour_re, 1)
    kind = F.regexp_extract("_t", r"(\p{L}+)\P{L}*\z", 1)
    return pairs.select(
        "stock_code", "description",
        pack.alias("pack_size"),
        F.when(colour != "", colour).alias("colour"),
        F.when(kind != "", kind).alias("product_type"),
    )
