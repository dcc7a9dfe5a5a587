"""Indicator time series from country-by-year sheets, with summaries, growth rankings and trends.

Raw sheets (`sheets`) and wide tables (`panel`) are normalized to a common schema used by all
analyses: one row per country with `indicator_code`, `country`, `country_code` and its `series`.
"""
