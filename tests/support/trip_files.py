"""Helpers for writing small trip CSV files."""

from pathlib import Path

HEADER = (
    "trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,"
    "to_station_id,to_station_name,usertype,gender,birthyear\n"
)


def make_trip(
    trip_id: int, trip_date: str = "2018-06-01", origin: int = 1, destination: int = 1
) -> str:
    """Build a trip CSV record whose duration in seconds equals `trip_id`."""
    timestamps = f"{trip_date} 10:00:00,{trip_date} 11:00:00"
    return f"{trip_id},{timestamps},1,{trip_id},{origin},S{origin},{destination},S{destination},,,1940\n"


def write_trips(path: Path, *trips: str) -> None:
    """Write a trip CSV file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(HEADER + "".join(trips))
