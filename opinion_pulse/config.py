"""Fixed parameters of the tracker.

Values here define results: changing one changes what the jobs compute.
Each job also accepts them as arguments, so these are only defaults.
"""

from __future__ import annotations

# Keywords the list-layout archive ingest keeps (case-sensitive substrings).
LIST_PAGE_KEYWORDS = ("Flüchtling", "Weidel", "Wagenknecht", "Ukraine")

# Keywords the delimited-layout archive ingest keeps (case-sensitive substrings).
DELIMITED_PAGE_KEYWORDS = ("Flüchtling", "Weidel", "Wagenknecht")

# Keywords counted by the daily view, in column order, with their column names.
DAILY_KEYWORDS = ("Flüchtling", "Weidel", "Wagenknecht", "Ukraine", "AfD", "Putin")
DAILY_KEYWORD_COLUMNS = (
    "kw_fluechtling",
    "kw_weidel",
    "kw_wagenknecht",
    "kw_ukraine",
    "kw_afd",
    "kw_putin",
)

# Daily view range: fixed 24-hour days from 2022-11-30 23:07 UTC; a day is
# emitted when it ends at or before the end bound.
DAILY_START_EPOCH = 1669849620
DAILY_END_EPOCH = 1671476400
DAY_SECONDS = 86400
DAY_LABEL_ZONE = "Europe/Berlin"
DAY_LABEL_PATTERN = "dd.MM.yyyy"

# Live window aggregation.
WINDOW_LENGTH = "15 minutes"
ALLOWED_LATENESS = "15 minutes"
WINDOW_TRIGGER = "5 minutes"
POST_ARCHIVE_TRIGGER = "60 seconds"
PREVIEW_TRIGGER = "120 seconds"

# Headline ingest deduplicates (day, title) within this lateness bound.
HEADLINE_LATENESS = "2 days"

# Archive page layouts.
LIST_CONTAINER_TAG = "div"
LIST_CONTAINER_CLASS = "txt"
LIST_CHILD_INDEX = 3
DELIMITED_ANCHOR = "Alle Texte von"
DELIMITED_SEPARATOR = "|"
DELIMITED_MARKER = "Ressort:"
DELIMITED_TAIL = 11

# Days a backfill covers (inclusive) and the poll interval of the scrapers.
BACKFILL_FIRST_DAY = "2022-11-30"
BACKFILL_LAST_DAY = "2022-12-20"
POLL_INTERVAL_SECONDS = 300

# Sentiment classes in the order the score lists use.
SENTIMENT_CLASSES = ("positive", "negative", "neutral")
