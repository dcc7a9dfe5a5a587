"""Flights: CSV ingestion with a quarantine, delay and traffic reports, and the route network."""
