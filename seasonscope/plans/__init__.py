"""End-to-end jobs: DataFrame-level compositions (per domain module) and
table-level entry points that read named tables from a folder (``jobs``)."""
