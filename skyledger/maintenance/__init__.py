"""Jobs that modify stored rows or keep derived tables in sync with them."""
