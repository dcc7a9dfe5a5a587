"""Prices: robots.txt policies, price extraction from crawled pages, and a scraped quote feed."""
