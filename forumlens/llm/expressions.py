"""Column expressions shared by the operators that run as plain Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes the much faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda can be inlined by the optimizer and then runs for every element;
    a lambda's own argument cannot.
    """
    return F.transform(F.array(value), body)[0]


def in_sample(docs: DataFrame, share: float) -> Column:
    """Whether a row belongs to a fixed sample of about ``share`` of the rows.

    ``doc_id``, where there is one, tells copies of a text apart, so that they do not enter all together.
    """
    key = F.xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns))
    return F.pmod(key, F.lit(1 << 30)) < int((1 << 30) * share)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
