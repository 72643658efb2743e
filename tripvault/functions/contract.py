"""The type contract of the bronze layer and the feed domain.

These values define the data model: which raw columns get a fixed type when a
monthly file is standardised, which feeds exist and how their rows are labelled,
and which columns hold the pickup and drop-off times in each feed.
"""

from __future__ import annotations

# Feed name (folder and file prefix) -> taxi category label written into rows.
FEEDS: dict[str, str] = {"yellow": "YELLOW", "green": "GREEN"}

# Bronze type contract: column name -> Spark SQL type. A column present in a
# file (matched ignoring case) is cast to this type and renamed to this
# spelling; columns outside the contract keep their own name and type.
BRONZE_CONTRACT: dict[str, str] = {
    "VendorID": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Pickup / drop-off columns of each feed; silver takes the first non-null.
PICKUP_COLUMNS: tuple[str, ...] = ("tpep_pickup_datetime", "lpep_pickup_datetime")
DROPOFF_COLUMNS: tuple[str, ...] = ("tpep_dropoff_datetime", "lpep_dropoff_datetime")

# Lineage columns bronze adds to every row, in output order.
LINEAGE_COLUMNS: tuple[str, ...] = ("taxi_category", "run_id", "ingestion_timestamp", "source_file")

# Column of the feed tables naming the monthly file a row arrived in.
LANDING_FILE_COLUMN = "landing_file"

# Silver partition layouts: the run folder and the published table.
SILVER_FOLDER_PARTITIONS: tuple[str, ...] = ("TaxiCategory", "PickupYear", "PickupMonth")
SILVER_TABLE_PARTITIONS: tuple[str, ...] = ("PickupYear", "PickupMonth")

SILVER_SCHEMA_DDL = (
    "VendorId bigint, PassengerCount double, TotalAmount decimal(18,2), "
    "PickupDateTime timestamp, DropOffDateTime timestamp, TaxiCategory string, "
    "PickupYear int, PickupMonth int, PickupHour int, RunId string, ProcessedAt timestamp"
)

SILVER_COLUMNS: tuple[str, ...] = tuple(part.split()[0] for part in SILVER_SCHEMA_DDL.split(", "))


def check_feeds(feeds) -> list[str]:
    """Validate feed names against the closed domain; unknown names raise."""
    names = list(feeds)
    unknown = [f for f in names if f not in FEEDS]
    if unknown:
        raise ValueError(
            f"unsupported feed(s) {unknown}; supported feeds: {', '.join(FEEDS)}"
        )
    if not names:
        raise ValueError("no feed given; supported feeds: " + ", ".join(FEEDS))
    return names


def category_of(feed: str) -> str:
    check_feeds([feed])
    return FEEDS[feed]
