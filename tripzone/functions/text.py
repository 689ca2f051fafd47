"""Text helpers: tokenizing and a feature-hashing text encoder.

The default encoder hashes lower-cased word tokens into a fixed number of
buckets (feature hashing, Weinberger et al. 2009) with a second hash bit for
the sign, then scales the vector to unit length.  It is a pure column
expression, so documents and questions are embedded on the executors, and it
is deterministic: identical text always gives the identical vector.  It is
lexical, not semantic; a learned encoder can be supplied instead
(``operators.vectors.embed_text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of letters or digits in any script.
_SPLIT_PATTERN = r"[^\p{L}\p{N}]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text; an empty array for empty text."""
    return F.filter(F.split(F.lower(text), _SPLIT_PATTERN), lambda t: t != "")


def token_hashes(text: Column, dim: int) -> Column:
    """``array<struct<b:int, s:double>>``: bucket and sign of every word token.

    The bucket is the first 8 hex digits of the token's MD5 modulo ``dim``; the
    sign comes from the 9th hex digit.
    """
    def one(t: Column) -> Column:
        h = F.md5(t)
        return F.struct(
            F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int").alias("b"),
            F.when(F.conv(F.substring(h, 9, 1), 16, 10).cast("int") < 8, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
        )

    return F.transform(word_tokens(text), one)


def bucket_counts(hashes: Column, dim: int) -> Column:
    """Signed bucket sums of a token-hash array, as a double array of length ``dim``."""
    return F.aggregate(
        hashes,
        F.array_repeat(F.lit(0.0), dim),
        lambda acc, h: F.transform(
            acc, lambda v, i: F.when(i == h.getField("b"), v + h.getField("s")).otherwise(v)
        ),
    )


def l2_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x, lambda acc: F.sqrt(acc))


def with_hashed_embedding(df: DataFrame, text_col: str, out_col: str, dim: int) -> DataFrame:
    """Add a signed feature-hashing embedding of ``text_col``, scaled to unit length.

    Built in three projections so that each intermediate array is computed
    once per row (a single nested expression would re-evaluate the token
    hashes inside every lambda step).  Empty text gives the zero vector.
    """
    tmp_h, tmp_v, tmp_n = f"_{out_col}_h", f"_{out_col}_v", f"_{out_col}_n"
    return (
        df.withColumn(tmp_h, token_hashes(F.col(text_col), dim))
        .withColumn(tmp_v, bucket_counts(F.col(tmp_h), dim))
        .withColumn(tmp_n, l2_norm(F.col(tmp_v)))
        .withColumn(
            out_col,
            F.transform(
                F.col(tmp_v),
                lambda x: F.when(F.col(tmp_n) > 0, x / F.col(tmp_n)).otherwise(F.lit(0.0)).cast("float"),
            ),
        )
        .drop(tmp_h, tmp_v, tmp_n)
    )


def thousands(n: Column) -> Column:
    """Whole number with thousands separators, e.g. 1,234."""
    return F.format_number(n, 0)
