"""Fuzzy-match texts at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (left, right) connecting all ids whose texts are one edit apart within a scope.

    `texts` has columns (id, scope, text); texts must be non-empty and unique within a scope. An
    edit inserts, deletes or substitutes one code point. Each text is bucketed by its own value and
    by every single-deletion variant. Texts that share a variant and deletion position differ by a
    substitution, and each is one insertion away from the variant itself, if it is in the input.

    Each bucket is linked as a star graph instead of pairwise. It holds at most one text per
    position and code point, regardless of the row count.
    """
    bucket_window = Window.partitionBy("scope", "shortened")
    position_window = bucket_window.orderBy("position").rangeBetween(0, 0)
    return (
        texts.selectExpr("*", "explode(sequence(0, char_length(text))) AS position")
        .selectExpr(
            "id",
            "scope",
            "position",
            "concat(left(text, position - 1), substr(text, position + 1)) AS shortened",
        )
        .select(
            F.col("id").alias("left"),
            F.coalesce(
                F.min(F.expr("IF(position = 0, id, NULL)")).over(bucket_window),
                F.min("id").over(position_window),
            ).alias("right"),
        )
        .filter("left != right")
    )
