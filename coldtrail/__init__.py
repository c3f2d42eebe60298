"""A dimensional warehouse for cold-email outreach, built on Spark DataFrames."""
