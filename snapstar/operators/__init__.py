"""Generic DataFrame -> DataFrame operators the feed jobs are built from."""
