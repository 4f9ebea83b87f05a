"""A small synthetic song catalog and event log on which the four star schema loads differ."""

from pathlib import Path

from tests.support.frames import write_json_lines

# Sunday, 2018-11-25, 10:00:00 UTC.
BASE_TIMESTAMP_MS = 1543140000000


def make_track(song_id: str | None, title: str, duration: float, **overrides) -> dict:
    """Build a song catalog record."""
    defaults = {"artist_id": "A1", "artist_name": "Ann", "year": 1999, "num_songs": 1}
    return {
        "song_id": song_id,
        "title": title,
        "duration": duration,
        **defaults,
        **overrides,
    }


def make_event(
    offset_ms: int,
    user_id: str,
    song: str | None,
    length: float | None = 200.0,
    **overrides,
) -> dict:
    """Build an event in the raw feed format, timestamped `offset_ms` after `BASE_TIMESTAMP_MS`."""
    defaults = {
        "page": "NextSong",
        "artist": "Ann",
        "level": "free",
        "itemInSession": 0,
    }
    user_fields = {
        "userId": user_id,
        "sessionId": int(user_id or 0),
        "firstName": f"User {user_id}",
    }
    return {
        "ts": BASE_TIMESTAMP_MS + offset_ms,
        "song": song,
        "length": length,
        **user_fields,
        **defaults,
        **overrides,
    }


TRACKS = {
    "TR1": make_track("S1", "Hit", 200.0, year=0, artist_location="Old town"),
    "TR2": make_track("S1", "Hit", 200.0),
    "TR3": make_track("S3", "Twin", 100.0),
    "TR4": make_track("S2", "Twin", 100.0),
    "TR5": make_track(None, "No id", 50.0, artist_id=None),
}
EVENTS = [
    make_event(1, "1", "Hit"),
    make_event(1, "1", "Hit"),
    make_event(900, "2", "Hit"),
    make_event(1_000, "1", "Hit", 200.2),
    make_event(2_000, "1", "Hit", 260.0),
    make_event(3_000, "1", "Twin", 100.0),
    make_event(4_000, "1", "Unknown", level="paid"),
    make_event(5_000, "", None, None, page="Home", artist=None),
]


def write_feeds(base_dir: Path) -> tuple[str, str]:
    """Write the song and event files; track IDs appear only in the file names."""
    for track_id, record in TRACKS.items():
        write_json_lines(
            base_dir / "songs" / track_id[-1] / "x" / f"{track_id}.json", record
        )
    write_json_lines(base_dir / "events/2018/11/early.json", *EVENTS[4:])
    write_json_lines(base_dir / "events/2018/11/late.json", *EVENTS[:4])
    return str(base_dir / "songs"), str(base_dir / "events")
