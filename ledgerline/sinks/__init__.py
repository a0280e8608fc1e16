"""Writers: CSV and text exports, and the commit-log tables used by incremental
and streaming jobs."""
