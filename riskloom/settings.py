"""Fixed rules of the risk model: weights, thresholds, sizes and field names."""

from __future__ import annotations

# The nine event fields every source delivers, in their documented order.
EVENT_FIELDS = (
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)

# Columns that locate a raw event; sorting by them gives input order
# (`csv` sorts before `feed`).
SRC_COLS = ("src_kind", "src_origin", "src_page", "src_pos")

CSV_KIND = "csv"
FEED_KIND = "feed"

# The six canonical categories.
CATEGORIES = (
    "cybersecurity",
    "legal_regulatory",
    "financial",
    "supply_chain",
    "leadership",
    "fraud_reputation",
)

# Reject reasons, in the order the checks run; the first failing one is kept.
REASON_COMPANY = "missing company name"
REASON_CATEGORY = "invalid category"
REASON_SEVERITY = "invalid severity"
REASON_CONFIDENCE = "invalid confidence"
REASON_DATE = "invalid published date"

# Recency weights: up to 7 days old (future included), up to 30, older.
RECENT_DAYS = 7
MONTH_DAYS = 30
WEIGHT_RECENT = "1.0"
WEIGHT_MONTH = "0.8"
WEIGHT_OLD = "0.6"

# Event score = min(SCORE_CAP, severity * SEVERITY_POINTS * confidence * weight).
SEVERITY_POINTS = 20
SCORE_CAP = 100

# A company's score is the mean of its TOP_EVENTS best event scores.
TOP_EVENTS = 5
# Levels: LOW below MEDIUM_FROM, MEDIUM below HIGH_FROM, HIGH from there on.
MEDIUM_FROM = "40"
HIGH_FROM = "70"
LEVELS = ("LOW", "MEDIUM", "HIGH")

# Profiles keep this many most frequent categories.
TOP_CATEGORIES = 3

# Lookups return this many rows when the caller gives no limit.
DEFAULT_LIMIT = 10

# Reports that rank within a group keep this many rows by default.
DEFAULT_TOP_K = 10

# Confidence below this counts as a weak report.
LOW_CONFIDENCE = "0.25"

# An event that arrives more than this many hours after publication is late.
LATE_HOURS = 168
