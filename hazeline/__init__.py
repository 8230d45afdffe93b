"""Spark ingestion, warehousing and analytics for aerosol optical depth (AOD) data from ground stations."""
