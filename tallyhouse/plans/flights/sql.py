"""DuckDB SQL reference implementations used to test the flight queries."""


def _rounded_mean_sql(
    total: str = "sum(arr_delay)", n: str = "count(arr_delay)"
) -> str:
    """Build SQL for a mean rounded to 2 decimals (half away from zero) using integer arithmetic."""
    return f"(sign({total}) * ((200 * abs({total}) + {n}) // nullif(2 * {n}, 0)))::double / 100"


def _parse_int_sql(position: int) -> str:
    field = f"fields[{position}]"
    return f"case when regexp_full_match({field}, '[+-]?[0-9]+') then try_cast({field} as int) end"


MEAN_DELAY = f"{_rounded_mean_sql()} as avg_arr_delay"
_FLIGHT_DATE = (
    "case when year between 1 and 9999 then try(make_date(year, month, day)) end"
)

_VALIDATED_LINES = f"""
with split as (
    select *, [
        if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
        for field in regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] as fields
    from flight_lines
), typed as (
    select *, {_parse_int_sql(1)} as year, {_parse_int_sql(2)} as month, {_parse_int_sql(3)} as day,
           nullif(fields[4], '') as origin, nullif(fields[5], '') as dest,
           {_parse_int_sql(6)} as dep_delay, {_parse_int_sql(7)} as arr_delay, {_parse_int_sql(8)} as cancelled
    from split
)
select *,
       line_no <> 1 and trim(line, ' ') <> '' as is_record,
       case when len(fields) <> 8 then null
            when year is null and fields[1] <> '' then 'year'
            when month is null and fields[2] <> '' then 'month'
            when day is null and fields[3] <> '' then 'day'
            when dep_delay is null and fields[6] <> '' then 'dep_delay'
            when arr_delay is null and fields[7] <> '' then 'arr_delay'
            when cancelled is null and fields[8] <> '' then 'cancelled' end as bad_column,
       case when len(fields) < 8 then 'too_few_fields'
            when len(fields) > 8 then 'too_many_fields'
            when bad_column is not null then 'bad_integer' end as reason
from typed
"""

PARSED_FLIGHT_LINES = f"""
select file_name, year, month, day, origin, dest, dep_delay, arr_delay, cancelled,
       case when reason is not null then line end as corrupt_record, reason, bad_column
from ({_VALIDATED_LINES}) where is_record
"""

DELIVERED_FLIGHTS = f"""
select * exclude (corrupt_record, reason, bad_column)
from ({PARSED_FLIGHT_LINES}) where reason is null
"""

FLIGHT_QUARANTINE = f"""
select file_name, corrupt_record, reason, bad_column
from ({PARSED_FLIGHT_LINES}) where reason is not null
"""

FLIGHT_FILE_AUDIT = f"""
select file_name,
       bool_or(line_no = 1
               and lower(line) = 'year,month,day,origin,dest,dep_delay,arr_delay,cancelled'
       ) as header_ok,
       count(*) filter (line_no <> 1 and not is_record) as n_blank,
       count(*) filter (is_record and reason is null) as n_valid,
       count(*) filter (is_record and reason is not null) as n_corrupt,
       n_corrupt / nullif(n_valid + n_corrupt, 0) as corrupt_share
from ({_VALIDATED_LINES}) group by file_name
"""

FLIGHT_LATE_DELIVERIES = f"""
with months as (
    select file_name, year, month, count(*) as total_vuelos from ({DELIVERED_FLIGHTS})
    where year is not null and month between 1 and 12 group by file_name, year, month
), own as (
    select distinct on (file_name) * from months order by total_vuelos desc, year desc, month desc
)
select months.*, 12 * (own.year::bigint - months.year) + own.month - months.month as months_late
from months join own using (file_name) where months_late > 0
"""

EXPORTED_FLIGHTS = "select * from flights"

FLIGHT_QUALITY_CHECKS = f"""
with counts as (
    select count(*) filter ({_FLIGHT_DATE} is null) as bad_date,
           count(*) filter (origin is null or dest is null) as missing_airport,
           count(*) filter (not regexp_full_match(origin, '[A-Z]{{3,4}}')
                            or not regexp_full_match(dest, '[A-Z]{{3,4}}')) as odd_airport_code,
           count(*) filter (origin = dest) as same_airport,
           count(*) filter (cancelled is null or cancelled not in (0, 1)) as bad_cancelled,
           count(*) filter (cancelled = 1 and arr_delay is not null) as cancelled_with_arrival,
           count(*) filter (cancelled = 0 and arr_delay is null) as flown_without_arrival,
           count(*) - (select count(*) from (select distinct * from flights)) as repeated_row
    from flights
)
select rule, n_rows, n_rows / (select nullif(count(*), 0) from flights) as share
from (unpivot counts on columns(*) into name rule value n_rows)
"""

HUB_ARRIVALS = "select * from flights where dest = 'LAX'"

HUB_ARRIVAL_DELAY = (
    f"select dest, {MEAN_DELAY} from flights where dest = 'LAX' group by dest"
)

MONTHLY_ARRIVAL_DELAY = (
    f"select year, month, {MEAN_DELAY} from flights group by year, month"
)

DEST_ARRIVAL_DELAY = f"""
select dest, count(*) as total_vuelos, count(arr_delay) as n_delays, {MEAN_DELAY},
       median(arr_delay::double) as median_arr_delay
from flights group by dest
"""

DEST_DELAY_VS_NETWORK = f"""
with dated as (select * from flights where year is not null and month between 1 and 12),
network as (
    select year, month, {_rounded_mean_sql()} as network_avg_arr_delay from dated group by year, month
), grid as (
    select *, unnest((select list(distinct dest) from dated where dest is not null)) as dest
    from network
), own as (
    select dest, year, month, count(*) as n, {MEAN_DELAY} from dated group by dest, year, month
)
select dest, year, month, coalesce(n, 0) as total_vuelos, avg_arr_delay, network_avg_arr_delay
from grid left join own using (dest, year, month)
"""

DEST_ROLLING_DELAY = f"""
with dated as (select dest, {_FLIGHT_DATE} as flight_date, arr_delay from flights)
select distinct dest, flight_date,
       count(*) over (partition by dest, flight_date) as total_vuelos,
       count(arr_delay) over recent as n_delays_28d,
       {_rounded_mean_sql("sum(arr_delay) over recent", "n_delays_28d")} as avg_arr_delay_28d
from dated where dest is not null and flight_date is not null
window recent as (partition by dest order by flight_date range interval 27 days preceding)
"""

ROUTE_TRAFFIC = f"""
select origin, dest, count(*) as total_vuelos, {MEAN_DELAY} from flights group by origin, dest
"""

ROUTE_TRAFFIC_ORDER = "total_vuelos desc, origin nulls first, dest nulls first"

BUSIEST_ROUTES = f"{ROUTE_TRAFFIC} order by {ROUTE_TRAFFIC_ORDER} limit 10"

ROUTE_DELAY_SUMMARY = f"""
select *, rank() over (order by total_vuelos desc) as rank from ({ROUTE_TRAFFIC})
"""

MONTHLY_ROUTE_TRAFFIC = """
select month, origin, dest, count(*) as total_vuelos from flights group by month, origin, dest
"""

MONTHLY_BUSIEST_ROUTES = f"""
select *, (row_number() over (partition by month order by {ROUTE_TRAFFIC_ORDER}))::int as rank
from ({MONTHLY_ROUTE_TRAFFIC}) qualify rank <= 3
"""

AIRPORT_MONTHLY_TOP_ROUTES = f"""
select year, month, origin,
       (row_number() over (partition by year, month, origin order by {ROUTE_TRAFFIC_ORDER}))::int as rank,
       dest, total_vuelos
from (select year, month, origin, dest, count(*) as total_vuelos from flights group by all)
qualify rank <= 3
"""

ROUTE_TRAFFIC_GROWTH = """
with routes as (
    select origin, dest, count(*) filter (year = 2019) as flights_start,
           count(*) filter (year = 2025) as flights_end
    from flights where origin is not null and dest is not null
    group by origin, dest having flights_start > 0 and flights_end > 0
), measures as (
    select 'absolute' as measure, *, (flights_end - flights_start)::double as growth from routes
    union all
    select 'relative', *, (flights_end - flights_start) / flights_start from routes
)
select *, (rank() over (partition by measure order by growth desc))::int as rank
from measures qualify rank <= 10
"""

FREQUENT_ROUTES = """
select year, origin, dest, count(*) as est_flights,
       (sum(count(*)) over (partition by year))::bigint as year_flights
from flights where year is not null and origin is not null and dest is not null
group by year, origin, dest qualify est_flights >= 0.0025::double * year_flights
"""

ONTIME_ROLLUP = f"""
select case grouping(year, month, origin)
           when 0 then 'origin' when 1 then 'month' when 3 then 'year' else 'total' end as level,
       year, month, origin, count(*) as total_vuelos,
       count(*) filter (cancelled = 1) / count(*) as cancelled_rate,
       avg((arr_delay < 15)::int) filter (cancelled = 0) as ontime_rate, {MEAN_DELAY}
from flights group by rollup (year, month, origin) having count(*) > 0
"""

_ROUTE_GRAPH_CTES = """
with recursive links as (
    select distinct origin, dest from flights where cancelled = 0 and origin <> dest
), airports as (select origin as airport from links union select dest from links)
"""

AIRPORT_LEGS_TO_HUB = f"""
{_ROUTE_GRAPH_CTES}, walks as (
    select airport, 0 as legs from airports where airport = 'LAX'
    union
    select origin, legs + 1 from walks join links on dest = airport
    where legs < (select count(*) from airports)
), shortest as (select airport, min(legs) as legs from walks group by airport)
select airport, legs,
       (select min(dest) from links join shortest as onward on onward.airport = dest
        where origin = airports.airport and onward.legs = shortest.legs - 1) as next_stop
from airports left join shortest using (airport)
"""

AIRPORT_ROUND_TRIP_GROUPS = f"""
{_ROUTE_GRAPH_CTES}, reachable as (
    select airport, airport as other from airports
    union
    select airport, dest from reachable join links on origin = other
)
select airport, min(other) as group_code, count(*) as group_size
from (select airport, other from reachable intersect select other, airport from reachable)
group by airport
"""

ARRIVAL_DELAY_FIT = """
with flown as (
    select * from flights
    where cancelled = 0 and dest is not null and dep_delay is not null and arr_delay is not null
), lines as (
    select dest, count(*) as n_flights, regr_slope(arr_delay, dep_delay) as slope,
           regr_intercept(arr_delay, dep_delay) as intercept
    from flown group by dest having count(*) >= 10 and count(distinct dep_delay) >= 2
)
select dest, n_flights, slope, intercept,
       sqrt(avg((arr_delay - intercept - slope * dep_delay) ** 2)) as rmse
from lines join flown using (dest) group by dest, n_flights, slope, intercept
"""
