"""Join documents against id lists, avoiding a shuffle of the document text where possible.

Each list is packed into bitmaps, with one row per bucket of 64 consecutive ids. Document ids are
mostly sequential, so this reduces the row count by up to 64x and never increases it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.operators.joins import broadcast_if_small


def semi_join_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return rows of `docs` whose doc_id is in `doc_ids`, appending the latter's flag columns.

    All other columns of `doc_ids` must be boolean flags. A flag is true if it is true in any row
    for that id. Null ids never match.
    """
    flags = [name for name in doc_ids.columns if name != "doc_id"]
    bitmaps = _build_id_bitmaps(doc_ids, flags)
    joined = docs.join(bitmaps, _bitmap_join_condition(docs, bitmaps))
    return joined.select(
        docs["*"], *(_is_bit_set(docs, bitmaps[flag]).alias(flag) for flag in flags)
    )


def anti_join_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return rows of `docs` whose doc_id is null or not in `doc_ids`."""
    bitmaps = _build_id_bitmaps(doc_ids, [])
    return docs.join(bitmaps, _bitmap_join_condition(docs, bitmaps), "anti")


def _build_id_bitmaps(doc_ids: DataFrame, flags: list[str]) -> DataFrame:
    """Build one (stretch, members, *flags) row per id bucket, with a broadcast hint if small."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(doc_ids))
    flag_bitmaps = (
        F.bit_or(F.when(F.col(flag), bit).otherwise(0)).alias(flag) for flag in flags
    )
    buckets = doc_ids.groupBy(_bitmap_bucket(doc_ids).alias("stretch"))
    return broadcast_if_small(
        buckets.agg(F.bit_or(bit).alias("members"), *flag_bitmaps)
    )


def _bitmap_join_condition(docs: DataFrame, bitmaps: DataFrame) -> Column:
    return (_bitmap_bucket(docs) == bitmaps["stretch"]) & _is_bit_set(
        docs, bitmaps["members"]
    )


def _is_bit_set(docs: DataFrame, bitmap: Column) -> Column:
    return F.bit_get(bitmap, _bit_position(docs)) == 1


def _bitmap_bucket(df: DataFrame) -> Column:
    return F.shiftright(df["doc_id"].cast("long"), 6)


def _bit_position(df: DataFrame) -> Column:
    return df["doc_id"].cast("long").bitwiseAND(63).cast("int")
