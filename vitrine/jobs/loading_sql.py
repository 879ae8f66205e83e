"""SQL queries that reproduce the data written by the loading jobs."""

from vitrine.jobs import sql_parts as sql

WRITTEN_FIELDS = """
SELECT row_id, coalesce(registreringsnummer_text, '') AS catalogNumber, coalesce(insamlare, '') AS recordedBy,
    coalesce(lokal, '') AS locality, coalesce(webbkoordinat, '') AS verbatimCoordinates,
    coalesce(annan_etikettinformation, '') AS occurrenceRemarks
FROM cryptogam_specimens
"""

SHEET_REGISTER = f"""
SELECT {sql.clean("herbarium_number")} AS catalogNumber, row_id, collector, country, NULL::VARCHAR AS curator_note,
    if(source_file IN ('sheets_4', 'sheets_5'), 1, 2) AS load_no
FROM herbarium_sheets WHERE catalogNumber IS NOT NULL {sql.qualify_first_row("catalogNumber", "load_no, row_id")}
"""

IMAGE_REGISTER = f"""
SELECT webb_file_ref_large AS identifier, row_id, herbarienummer AS catalogNumber, imaged_by AS creator
FROM {sql.transform_text_columns(sql.clean, "herbarium_images")} WHERE identifier IS NOT NULL {sql.qualify_first_row("identifier")}
"""

LATEST_SHEETS = f"""
SELECT {sql.clean("herbarium_number")} AS catalogNumber, row_id, {sql.format_iso_timestamp("uppdaterat")} AS modified,
    art_id, collector, locality
FROM herbarium_sheets WHERE catalogNumber IS NOT NULL
{sql.qualify_first_row("catalogNumber", "modified DESC NULLS LAST, row_id DESC")}
"""
