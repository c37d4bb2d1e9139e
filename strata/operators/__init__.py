"""Table-level jobs over a corpus: catalogs, references, metadata, text,
edits, descriptors and rasters."""
