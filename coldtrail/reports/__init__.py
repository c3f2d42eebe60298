"""Lead and campaign reports built from stored or recomputed star schema relations."""
