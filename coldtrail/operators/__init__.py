"""Generic DataFrame operators that Spark lacks. They take column names and contain no outreach-specific logic."""
