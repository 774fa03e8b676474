"""Spark jobs for a restaurant map: crawl, load, score and publish places, track history, and monitor job runs."""
