"""Brewery feed schema and conventions shared by all layers."""

# Feed record fields, in the order the service sends them.
FEED_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Holds a JSON object of the fields that are not in the schema.
RESCUED_DATA_COLUMN = "_rescued_data"

# Inputs to ``row_hash``, in hashing order. Changing this makes every stored record look new.
HASHED_FIELDS = (*sorted(FEED_FIELDS), RESCUED_DATA_COLUMN)

# Silver's unique key (one row per version) and the sort order of a brewery's versions.
VERSION_KEY = ("id", "row_hash")
VERSION_ORDER = ("ingestion_time", "source_file", "row_hash")

# Records that are not yet merged are ordered by fetch time, not arrival time.
FETCH_ORDER = ("fetched_at", "record_id")

# Bronze is partitioned by fetch date in the feed's time zone.
DATE_PARTITION_COLUMNS = ("year", "month", "day")
FEED_TIME_ZONE = "America/Sao_Paulo"

# Pages requested in each run.
FEED_PAGES = range(1, 251)

# Maximum delay between fetch and landing before a record counts as late.
LATE_AFTER_DAYS = 3
