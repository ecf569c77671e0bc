"""Feed configuration and end-to-end runs: validation, paths, exports, reruns and backfills."""
