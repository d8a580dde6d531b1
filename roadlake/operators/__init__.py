"""DataFrame operators: decoding, deduplication, joins, rollups, scans, tracks, models."""
