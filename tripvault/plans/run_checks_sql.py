"""Reference SQL (DuckDB) of the checks of runs, over the feed tables."""

_SILVER = """
select 'YELLOW' as TaxiCategory, VendorID::bigint as VendorId, passenger_count::double as PassengerCount, total_amount::decimal(18,2) as TotalAmount,
    tpep_pickup_datetime as PickupDateTime, tpep_dropoff_datetime as DropOffDateTime, landing_file
from yellow_trips where tpep_dropoff_datetime >= tpep_pickup_datetime
union all
select 'GREEN', VendorID, passenger_count, total_amount::decimal(18,2), lpep_pickup_datetime, lpep_dropoff_datetime, landing_file
from green_trips where lpep_dropoff_datetime >= lpep_pickup_datetime
"""

RUN_COMPARISON_SQL = f"""
with silver as ({_SILVER}), counted as (
    select TaxiCategory, VendorId, PassengerCount, TotalAmount, PickupDateTime, DropOffDateTime,
        count(*) filter (regexp_extract(landing_file, '(\\d+-\\d+).parquet$', 1) between '2023-01' and '2023-06') as a,
        count(*) filter (regexp_extract(landing_file, '(\\d+-\\d+).parquet$', 1) between '2023-02' and '2023-07') as b
    from silver group by all
)
select TaxiCategory, year(PickupDateTime)::integer as PickupYear, month(PickupDateTime)::integer as PickupMonth,
    sum(a)::bigint as old_rows, sum(b)::bigint as new_rows, sum(least(a, b))::bigint as kept,
    sum(a - least(a, b))::bigint as removed, sum(b - least(a, b))::bigint as added,
    coalesce(sum(TotalAmount * (b - a)), 0)::decimal(28,2) as total_change
from counted where a + b > 0 group by 1, 2, 3
"""
