"""Border arrivals, enriched with open data on airports, cities and temperatures."""
