"""Default parameters of the trip and zone jobs.

Every job takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as _dt
import os



def run_date() -> _dt.date:
    """The day a job runs for when its caller names none: ``TRIPZONE_AS_OF`` (YYYY-MM-DD) if set, else today.

    The staging window and retention keep the twelve complete months before this day's month.
    """
    given = os.environ.get("TRIPZONE_AS_OF")
    return _dt.date.fromisoformat(given) if given else _dt.date.today()


RETENTION_MONTHS = 12

# First month the incremental loader considers, and the row count from which a
# month counts as already loaded (stray rows alone must not mark it loaded).
LOAD_START_MONTH = "2025-01"
LOADED_MONTH_MIN_ROWS = 1000

# City bounding box used by the place extract, inclusive on every side.
CITY_BBOX = {"lat_min": 40.49, "lat_max": 40.92, "lon_min": -74.27, "lon_max": -73.68}

# Venue categories: output column and the case-sensitive label prefix it matches.
VENUE_CATEGORY_PREFIXES = (
    ("dining", "Dining and Drinking"),
    ("bar", "Dining and Drinking > Bar"),
    ("office", "Business and Professional Services > Office"),
    ("retail", "Retail"),
    ("lodging", "Travel and Transportation > Lodging"),
    ("entertainment", "Arts and Entertainment"),
)

# Nightlife tier thresholds on a zone's bar count (inclusive).
NIGHTLIFE_HIGH_BARS = 150
NIGHTLIFE_MEDIUM_BARS = 50

# Zone tag thresholds (inclusive), in the order the tags are listed.
TAG_TOP_NIGHTLIFE_BARS = 150
TAG_ACTIVE_NIGHTLIFE_BARS = 50
TAG_BUSINESS_OFFICES = 400
TAG_TOURIST_LODGING = 40
TAG_ARTS_ENTERTAINMENT = 150
TAG_DINING_DESTINATION = 800

# Late-night pickups: hour of day >= 22 or <= 4.
LATE_NIGHT_FROM_HOUR = 22
LATE_NIGHT_TO_HOUR = 4

# Calendar spine bounds, inclusive.
SPINE_START = _dt.date(2024, 1, 1)
SPINE_END = _dt.date(2027, 12, 31)

# Text encoder and retrieval defaults.
EMBEDDING_DIM = 64
SEARCH_K = 8

# Spatial join grid cell size in degrees.
SPATIAL_CELL_DEG = 0.01

# Largest row count a side may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000
