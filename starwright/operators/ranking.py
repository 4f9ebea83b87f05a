"""Select the top-ranked rows by a measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import join_null_safe


def top_k(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top `k` rows by `measure`, in descending order.

    Ties are broken by the other columns from left to right, ascending with nulls last, so the
    result is deterministic. Each task keeps only its local top `k`, which avoids a full sort.
    """
    tiebreakers = [F.asc_nulls_last(name) for name in df.columns if name != measure]
    return df.orderBy(F.desc_nulls_last(measure), *tiebreakers).limit(k)


def top_with_ties(df: DataFrame, measure: str, per: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the maximum `measure`, overall or within each `per` group."""
    max_df = df.groupBy(*per).agg(F.max(measure).alias(measure))
    return join_null_safe(df, max_df, [*per, measure], "left_semi")
