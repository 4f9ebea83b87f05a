"""Reports on song catalog coverage and name mismatches.

Plays are always pre-aggregated by name before joining the catalog, so popular songs cause no skew.
"""

from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import normalize_name, has_text
from starwright.operators.cleaning import drop_missing_keys
from starwright.operators.components import connected_components
from starwright.operators.joins import prepare_for_skew_join, union_all
from starwright.plans.plays import dimensions, facts
from starwright.plans.plays.feeds import plays, filter_user_plays

# The event log columns that must match the catalog for each rule.
MATCH_RULES = {
    "artist": ["artist"],
    "artist_title": ["artist", "song"],
    "artist_title_duration": ["artist", "song", "length"],
}


def _count_plays_by(play_events: DataFrame, *keys: str) -> DataFrame:
    return play_events.groupBy(*keys).agg(F.count("*").alias("plays"))


def _select_as_log_columns(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "artist_name AS artist", "title AS song", "duration AS length"
    )


def plays_by_song(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count known users' plays per latest song record, joined on title, artist and exact length."""
    recordings = facts.recordings(
        dimensions.get_latest_songs(catalog), dimensions.get_latest_artists(catalog)
    )
    matched = _count_plays_by(filter_user_plays(events), *facts.RECORDING).join(
        recordings, list(facts.RECORDING)
    )
    return matched.selectExpr("song_id", "song AS title", "artist AS name", "plays")


def match_rates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the fraction of plays that match a catalog row for each of the `MATCH_RULES`.

    Play counts and catalog rows are unioned and matched in one aggregation to avoid a join per rule.
    """

    def build_rule_row(rule: str, keys: list[str]) -> Column:
        key_columns = (
            F.col(c) if c in keys else F.lit(None).alias(c) for c in facts.RECORDING
        )
        in_catalog = reduce(and_, map(F.isnotnull, keys), F.isnull("plays"))
        return F.struct(
            F.lit(rule).alias("match_on"),
            *key_columns,
            "plays",
            in_catalog.alias("known")
        )

    combined = union_all(
        [
            _count_plays_by(plays(events), *facts.RECORDING),
            _select_as_log_columns(catalog),
        ]
    )
    per_key = (
        combined.select(
            F.inline(F.array(*starmap(build_rule_row, MATCH_RULES.items())))
        )
        .groupBy("match_on", *facts.RECORDING)
        .agg(F.sum("plays").alias("plays"), F.bool_or("known").alias("known"))
    )

    def sum_plays(rule: str) -> Column:
        rule_plays = F.when(F.col("match_on") == rule, F.col("plays"))
        return F.struct(
            F.lit(rule).alias("match_on"),
            F.zeroifnull(F.sum(rule_plays)).alias("plays"),
            F.zeroifnull(F.sum(F.when(F.col("known"), rule_plays))).alias("matched"),
        )

    report = per_key.agg(F.array(*map(sum_plays, MATCH_RULES)).alias("rules")).select(
        F.inline("rules")
    )
    return report.withColumn("match_rate", F.try_divide("matched", "plays"))


def _count_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = MATCH_RULES["artist_title"]
    counts = _count_plays_by(plays(events).dropna(subset=keys), *keys)
    return counts.join(
        _select_as_log_columns(catalog).select(*keys).distinct(), keys, "left_anti"
    )


def unmatched_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played (artist, song) pairs missing from the catalog, with an `artist_known` flag."""
    unmatched = _count_unmatched_plays(events, catalog)
    artists = (
        _select_as_log_columns(catalog)
        .select("artist", F.lit(True).alias("artist_known"))
        .distinct()
    )
    return unmatched.join(prepare_for_skew_join(artists), "artist", "left").fillna(
        False, "artist_known"
    )


def artist_name_anomalies(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the most common catalog spelling for logged artists that differ only in spelling.

    Uses an equi-join on normalized names to avoid pairwise comparisons.
    """
    spellings = (
        _select_as_log_columns(catalog)
        .filter("artist IS NOT NULL")
        .groupBy("artist")
        .count()
    )
    most_common = F.min(F.struct(-F.col("count"), "artist"))["artist"].alias(
        "suggestion"
    )
    suggestions = (
        spellings.withColumn("form", normalize_name("artist"))
        .groupBy("form")
        .agg(most_common)
    )

    counts = _count_plays_by(plays(events).filter("artist IS NOT NULL"), "artist")
    unmatched = counts.join(spellings, "artist", "left_anti").withColumn(
        "form", normalize_name("artist")
    )
    anomalies = unmatched.join(suggestions, "form").filter(has_text("form"))
    return anomalies.select("artist", "suggestion", "plays")


def recoverable_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (artist, song) pairs that match the catalog only after name normalization.

    If several catalog rows match, the one with the smallest song ID is suggested.
    """
    match_keys = {
        "artist_form": normalize_name("artist"),
        "song_form": normalize_name("song"),
    }
    songs = catalog.selectExpr(
        "song_id", "artist_name AS artist", "title AS song"
    ).dropna()
    first_match = F.min(F.struct(*songs.columns)).alias("found")
    suggestions = songs.withColumns(match_keys).groupBy(*match_keys).agg(first_match)

    unmatched = drop_missing_keys(
        _count_unmatched_plays(events, catalog).withColumns(match_keys), *match_keys
    )
    return unmatched.join(suggestions, list(match_keys)).selectExpr(
        "artist",
        "song",
        "plays",
        "found.song_id",
        "found.artist AS artist_name",
        "found.song AS title",
    )


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Find connected components of artist IDs that share names, labeled by their smallest ID.

    Each ID has an edge only to the smallest ID for each of its names. This yields the same
    components as connecting all pairs, with just one edge per (ID, name).
    """
    artists = catalog.filter("artist_id IS NOT NULL")
    names = (
        artists.filter(has_text("artist_name"))
        .select("artist_name", "artist_id")
        .distinct()
    )
    min_ids = names.groupBy("artist_name").agg(F.min("artist_id").alias("first_id"))
    edges = names.join(prepare_for_skew_join(min_ids), "artist_name")
    members = connected_components(edges, "artist_id", "first_id").toDF(
        "artist_id", "group_id"
    )

    # `members` omits each component's smallest ID, so add it back.
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = union_all(
        [
            members.join(prepare_for_skew_join(sizes), "group_id"),
            sizes.withColumn("artist_id", sizes.group_id),
        ]
    )
    return (
        artists.select("artist_id")
        .distinct()
        .join(grouped, "artist_id", "left")
        .selectExpr(
            "artist_id",
            "coalesce(group_id, artist_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
