"""DuckDB reference SQL that the tests use to validate the indicator queries."""

from tallyhouse.plans.indicators.countries import AGGREGATE_CODES

_IS_COUNTRY = f"(country_code is null or country_code not in {AGGREGATE_CODES})"

SHEET_LINES = """
select *, [
    if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
    for field in regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
] as fields
from indicator_lines
where starts_with(file_name, 'API_SH.XPD.CHEX') and ends_with(file_name, '.csv')
"""

NORMALIZED_HEADERS = f"""
select file_name, position::int as position, raw_name,
       translate(lower(trim(raw_name)), ' /-', '___') as clean_name
from (
    select file_name, generate_subscripts(fields, 1) as position, unnest(fields) as raw_name
    from ({SHEET_LINES}) where line_no = 5
) where raw_name <> ''
"""

RENAMED_HEADERS = f"""
select * replace (if(clean_name = 'country_name', 'country', clean_name) as clean_name)
from ({NORMALIZED_HEADERS})
"""

INDICATOR_SHEET_COLUMNS = f"""
select *, regexp_full_match(clean_name, '[0-9]+') as is_year,
       count(*) over (partition by file_name, clean_name) > 1 as collides
from ({RENAMED_HEADERS})
"""

_HEADERS = f"""
select file_name, clean_name, min(position) as position from ({NORMALIZED_HEADERS}) group by all
"""

SHEET_ROWS = f"""
with ids as (
    select file_name, min(position) filter (clean_name = 'indicator_code') as indicator_at,
           min(position) filter (clean_name = 'country_name') as name_at,
           min(position) filter (clean_name = 'country_code') as code_at
    from ({_HEADERS}) group by file_name
)
select file_name, line_no, nullif(fields[indicator_at], '') as indicator_code,
       nullif(fields[name_at], '') as country, nullif(fields[code_at], '') as country_code, fields
from ({SHEET_LINES}) join ids using (file_name) where line_no > 5 and trim(line, ' ') <> ''
"""

SHEET_CELLS = f"""
select file_name, line_no, indicator_code, country, country_code,
       try_cast(clean_name as int) as year,
       case when isfinite(try_cast(fields[position] as double))
            then try_cast(fields[position] as double) end as value
from ({SHEET_ROWS}) join ({_HEADERS}) using (file_name)
where regexp_full_match(clean_name, '[0-9]+')
"""

_PUBLISHED_VALUES = f"""
with releases as (
    select file_name, try_cast(fields[2] as date) as released from ({SHEET_LINES})
    where line_no = 3 and regexp_full_match(fields[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
select indicator_code, country, year, value, released, file_name
from ({SHEET_CELLS}) left join releases using (file_name)
where indicator_code is not null and country is not null and value is not null
"""

_NEWEST_FIRST = "order by released desc nulls last, file_name desc, value desc"

INDICATOR_RELEASE_MERGE = f"""
select * from ({_PUBLISHED_VALUES})
qualify row_number() over (partition by indicator_code, country, year {_NEWEST_FIRST}) = 1
"""

INDICATOR_REVISIONS = f"""
select indicator_code, country, year, last(value {_NEWEST_FIRST}) as first_value,
       first(value {_NEWEST_FIRST}) as current_value, max(released) as released,
       (current_value - first_value) / if(first_value = 0, 0, first_value) as relative_change
from ({_PUBLISHED_VALUES}) group by indicator_code, country, year
having first_value <> current_value
"""

PANEL_PREVIEW = "select * from indicator_panel order by indicator_code, country limit 5"

FOCUS_ROWS = "select * from indicator_panel where lower(country) = 'guatemala'"

COUNTRY_ROWS = f"select * from indicator_panel where {_IS_COUNTRY}"

COMPARED_YEARS = """
select indicator_code, country, country_code, columns('^y20[1-9][0-9]$') from indicator_panel
"""

PANEL_CELLS = """
select indicator_code, country, country_code, name[2:]::int as year,
       case when isfinite(cell) then cell end as value
from indicator_panel unpivot include nulls (cell for name in (columns('^y[0-9]+$')))
"""

PANEL_OBSERVATIONS = f"select * from ({PANEL_CELLS}) where value is not null"

INDICATOR_LONG_EXPORT = PANEL_OBSERVATIONS

LATEST_OBSERVATIONS = f"""
select indicator_code, country, year, value from ({PANEL_OBSERVATIONS})
qualify row_number() over (partition by indicator_code, country order by year desc) <= 10
"""

SUMMARY_FIGURES = """
min(year) as year_start, max(year) as year_end, count(*)::int as n_years,
arg_min(value, year) as first_value, arg_max(value, year) as last_value,
avg(value) as mean_value, median(value) as median_value,
case when first_value <= 0 then 0
     when n_years = 1 or (last_value < 0 and n_years > 2) then null
     else (last_value / first_value) ** (1 / (n_years - 1)) - 1 end as cagr
"""

SERIES_SUMMARY = f"""
select indicator_code, country, {SUMMARY_FIGURES}, printf('%.3f%%', 100 * cagr) as cagr_label
from ({LATEST_OBSERVATIONS}) group by indicator_code, country
"""

SERIES_MEAN = f"select indicator_code, country, mean_value from ({SERIES_SUMMARY})"

SERIES_MEDIAN = f"select indicator_code, country, median_value from ({SERIES_SUMMARY})"

SERIES_ENDPOINTS = f"""
select indicator_code, country, year_start, year_end, first_value, last_value, n_years
from ({SERIES_SUMMARY})
"""

SERIES_CAGR = f"select indicator_code, country, cagr from ({SERIES_SUMMARY})"

SERIES_GAP_FILL = f"""
with observed as ({PANEL_OBSERVATIONS})
select cell.indicator_code, cell.country, cell.year,
       coalesce(cell.value,
                a.value + (b.value - a.value) * (cell.year - a.year) / (b.year - a.year)) as value,
       cell.value is null as filled
from ({PANEL_CELLS}) cell
asof join observed a
    on a.indicator_code = cell.indicator_code and a.country = cell.country and cell.year >= a.year
asof join observed b
    on b.indicator_code = cell.indicator_code and b.country = cell.country and cell.year <= b.year
"""

SERIES_TREND_FORECAST = f"""
select indicator_code, country, year, mean_value + slope * (year - mean_year) as forecast, slope,
       n_years
from (
    select indicator_code, country, max(year) + unnest([1, 2, 3]) as year, avg(year) as mean_year,
           avg(value) as mean_value, regr_slope(value, year) as slope, count(*)::int as n_years
    from ({LATEST_OBSERVATIONS}) group by indicator_code, country having count(*) >= 3
)
"""


def build_growth_sql(relation: str) -> str:
    """Build the growth query for a relation with `country_code`, `y2012` and `y2022` columns."""
    return f"""
    select *, y2022 - y2012 as crecimiento_absoluto,
           case when y2012 = 0 then sign(y2022) * 'infinity'::double
                else (y2022 - y2012) / y2012 end as crecimiento_relativo
    from {relation}
    where {_IS_COUNTRY} and isfinite(y2012) and isfinite(y2022) and (y2012 <> 0 or y2022 <> 0)
    """


PERIOD_GROWTH = f"""
select indicator_code, country, crecimiento_absoluto, crecimiento_relativo
from ({build_growth_sql("indicator_panel")})
"""

GROWTH_IN_ORDER = (
    f"{PERIOD_GROWTH} order by crecimiento_absoluto desc, indicator_code, country"
)

INDICATOR_GROWTH_RANKS = f"""
select *,
       (rank() over (partition by indicator_code order by crecimiento_absoluto desc))::int
           as rank_abs,
       (rank() over (partition by indicator_code order by crecimiento_relativo desc))::int
           as rank_rel
from ({PERIOD_GROWTH})
"""

GROWTH_RANKS = f"""
select *, rank() over (order by crecimiento_relativo desc) as overall_rank_rel
from ({INDICATOR_GROWTH_RANKS})
"""

GROWTH_LEADERS = f"""
with ranked as ({INDICATOR_GROWTH_RANKS})
select indicator_code, 'absolute' as measure, country, crecimiento_absoluto as growth,
       rank_abs as rank
from ranked where rank_abs <= 10
union all
select indicator_code, 'relative', country, crecimiento_relativo, rank_rel
from ranked where rank_rel <= 10
"""

ABSOLUTE_GROWTH_LEADERS = f"""
select * exclude (measure) from ({GROWTH_LEADERS}) where measure = 'absolute'
"""

GROWTH_CHART_ROWS = f"""
select indicator_code,
       (row_number() over (
           partition by indicator_code order by crecimiento_absoluto desc, country
       ))::int as position,
       country, crecimiento_absoluto,
       if(crecimiento_absoluto < 0, '-', '+')
           || abs(crecimiento_absoluto)::varchar::decimal(38, 2) || '%' as label
from ({PERIOD_GROWTH}) qualify position <= 10
"""

BENCHMARK_COMPARE = f"""
with cells as (select * from ({PANEL_CELLS}) where year >= 2010),
benchmark as (
    select indicator_code, year, value as benchmark_value from cells where country_code = 'LAC'
    qualify row_number() over (partition by indicator_code, year order by country) = 1
)
select indicator_code, country, year, value, benchmark_value, value - benchmark_value as gap
from cells left join benchmark using (indicator_code, year)
where country_code is distinct from 'LAC'
"""

FOCUS_VS_BENCHMARK = f"""
select * exclude (gap) from ({BENCHMARK_COMPARE}) where lower(country) = 'guatemala'
"""

INDICATOR_YEAR_COVERAGE = f"""
select indicator_code, year, count(*) as n_countries, count(value) as n_values,
       n_values / n_countries as coverage, median(value) as median_value
from ({PANEL_CELLS}) where {_IS_COUNTRY} group by indicator_code, year
"""
