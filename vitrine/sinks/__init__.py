"""Writers for delimited text, archives and keyed tables. None of them deletes caller-provided data."""
