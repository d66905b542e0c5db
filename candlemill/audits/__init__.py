"""Data quality reports on the stored bars, the feed and the download runs."""
