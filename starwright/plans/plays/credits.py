"""Split multi-artist names in the song catalog into individual track credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import prepare_for_skew_join
from starwright.operators.skew import Link, join_chain

# Delimiters between artists. Commas and ampersands are excluded because they occur in band names.
SEPARATOR = r"(?i);| (?:/|feat\.|featuring|with) "


def artist_credits(catalog: DataFrame) -> DataFrame:
    """Return each track's distinct artists in order, with their most frequent ID on solo tracks."""
    parts = F.transform(F.split("artist_name", SEPARATOR), lambda part: F.trim(part))
    tracks = catalog.withColumn("names", F.array_distinct(F.array_remove(parts, "")))

    solo_tracks = tracks.filter("size(names) = 1 AND artist_id IS NOT NULL")
    id_counts = solo_tracks.groupBy(
        F.col("names")[0].alias("credited_name"), "artist_id"
    ).count()
    most_common_id = F.min(F.struct(-F.col("count"), "artist_id"))["artist_id"]
    id_lookup = id_counts.groupBy("credited_name").agg(
        most_common_id.alias("credited_artist_id")
    )

    credits = tracks.select(
        "track_id", F.posexplode("names").alias("index", "credited_name")
    )
    joined = join_chain(
        credits, Link(prepare_for_skew_join(id_lookup), ["credited_name"], "left")
    )
    return joined.selectExpr(
        "track_id", "index + 1 AS position", "credited_name", "credited_artist_id"
    )
