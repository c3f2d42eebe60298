"""Raw inputs: schemas, file formats, the dated landing zone and the archive of all loads."""
