"""Batch SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from vitrine.jobs import sql_parts as sql
from vitrine.jobs.cleaning_sql import MERGED_FOSSILS

_CLEAN_ZOOLOGY_SPECIMENS = sql.transform_text_columns(sql.clean, "zoology_specimens")

FIRST_SEEN_ANIMALS = f"""
SELECT source_file, catalog_number AS catalogNumber, row_id, scientific_name AS scientificName,
    recorded_by AS recordedBy, locality
FROM {_CLEAN_ZOOLOGY_SPECIMENS} WHERE catalog_number IS NOT NULL {sql.qualify_first_row("source_file, catalog_number")}
"""

RELEASED_IMAGES = f"""
SELECT row_id, source_file, catalog_number AS catalogNumber, image_file_name AS identifier
FROM {sql.transform_text_columns(sql.clean, "zoology_images")} SEMI JOIN {_CLEAN_ZOOLOGY_SPECIMENS} USING (source_file, catalog_number)
WHERE identifier IS NOT NULL
"""

ASSEMBLED_FOSSILS = f"SELECT catalogNumber, n_rows, genus, type_status, taxonRemarks FROM ({MERGED_FOSSILS})"

MONTHLY_ENTRIES = f"""
SELECT source_file, coalesce(strftime({sql.parse_timestamp("skapad_datum")}, '%Y-%m'), 'unknown') AS entry_month,
    count(*) AS n_rows, count(*) - count({sql.clean("registreringsnummer_text")}) AS n_unnumbered,
    count(*) - count(katalog_id) AS n_unfiled
FROM cryptogam_specimens GROUP BY ALL
"""
