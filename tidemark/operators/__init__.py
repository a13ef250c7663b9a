"""DataFrame -> DataFrame operators of the feed's jobs and reports."""
