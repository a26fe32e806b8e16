"""Word statistics over ticket descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word separators: space, tab, newline, carriage return and form feed.
_SEPARATORS = "[ \\t\\n\\r\\f]+"


def description_word_counts(clean: DataFrame, column: str = "ticket_description") -> DataFrame:
    """Occurrences of each lower-cased word; punctuation stays in words.
    Counting is a map-side combined aggregate, so frequent words do not
    concentrate rows in one task."""
    words = clean.select(F.explode(F.split(F.lower(column), _SEPARATORS)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
