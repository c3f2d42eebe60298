"""Jobs that maintain the warehouse: the daily build, its replay from the archive, and the exports."""
