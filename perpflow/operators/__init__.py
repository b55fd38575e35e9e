"""Row-level and series-level DataFrame operators."""
