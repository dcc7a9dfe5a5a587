"""DuckDB reference SQL that the tests use to validate the price queries.

Queries that parse HTML or robots.txt are validated against Python's built-in parsers instead.
"""

_PRICE = "nullif(try_cast(regexp_replace(price_text, '[^0-9.]', '', 'g') as double), 'infinity')"
_IS_LITERAL = r"regexp_full_match(price_text, '[\s\pZ]*\$[0-9,.]+[\s\pZ]*')"

SCREENED_PAGES = """
select page_id, url, if(status not between 400 and 599, html, null) as html,
       case when status is null then 'fetch_failed'
            when status between 400 and 599 then 'http_error' end as error
from price_pages
"""

QUOTE_PRICES = f"select quote_id, price_text, {_PRICE} as price from price_quotes"

PLAIN_DOLLAR_QUOTES = f"select * from price_quotes where {_IS_LITERAL}"

PRICE_TEXT_CLEAN = f"""
select distinct quote_id, {_PRICE} as price,
       '$' || price::varchar::decimal(38, 2) || ' USD' as label,
       coalesce({_IS_LITERAL}, false) as is_literal,
       case when coalesce(price_text, '') = '' then 'empty'
            when price is null then 'not_a_number' end as error
from price_quotes
"""

PRICED_QUOTES = f"""
select distinct *, seen_at::date as quote_date, {_PRICE} as price from price_quotes where price > 0
"""

PRICE_OUTLIERS = f"""
select quote_id, asset, origin, quote_date, price, median(price) over asset_day as day_median
from ({PRICED_QUOTES})
window asset_day as (partition by asset, quote_date)
qualify count(*) over asset_day >= 3 and (price > 2 * day_median or price < day_median / 2)
"""

ASSET_PRICE_TREND = f"""
with days as (
    select asset, quote_date, median(price) as price from ({PRICED_QUOTES})
    group by asset, quote_date
    qualify row_number() over (partition by asset order by quote_date desc) <= 10
)
select asset, min(quote_date) as date_start, max(quote_date) as date_end, count(*)::int as n_days,
       avg(price) as mean_price, median(price) as median_price,
       (arg_max(price, quote_date) / arg_min(price, quote_date)) ** (1 / nullif(n_days - 1, 0)) - 1
           as daily_growth
from days group by asset
"""
