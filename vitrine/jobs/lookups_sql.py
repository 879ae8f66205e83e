"""SQL equivalents of the lookup jobs."""

SHEETS_WITH_TAXA = """
SELECT row_id, herbarium_number, s.art_id, s.familj AS familj_x, s.auktor AS auktor_x, slakte_plus_art,
    t.auktor AS auktor_y, t.familj AS familj_y
FROM herbarium_sheets s JOIN herbarium_taxa t ON s.art_id IS NOT DISTINCT FROM t.art_id
"""

ENTRIES_WITH_SPECIMENS = """
SELECT c.katalog_id, katalognamns_id, row_id, source_file, registreringsnummer_text
FROM cryptogam_specimens s RIGHT JOIN cryptogam_catalog c ON s.katalog_id IS NOT DISTINCT FROM c.katalog_id
"""

CATALOGUE_AND_NAMES = """
SELECT katalog_id, katalognamns_id, namn_id, namn, auktor
FROM cryptogam_catalog FULL JOIN cryptogam_names ON katalognamns_id IS NOT DISTINCT FROM namn_id
"""

LABELS_IN_CHECKLIST = """
SELECT row_id, genus, specie, s.art_id AS art_id_x, t.art_id AS art_id_y, slakte_plus_art
FROM herbarium_sheets s
LEFT JOIN herbarium_taxa t ON genus IS NOT DISTINCT FROM slakte AND specie IS NOT DISTINCT FROM epitet
"""

LOOKUP_OUTCOMES = """
WITH specimens AS (
    SELECT row_id, source_file, s.katalog_id, count(c.katalog_id) AS entries, count(namn_id) AS paths
    FROM cryptogam_specimens s
    LEFT JOIN cryptogam_catalog c ON s.katalog_id = c.katalog_id
    LEFT JOIN cryptogam_names ON katalognamns_id = namn_id
    GROUP BY ALL)
SELECT source_file,
    CASE WHEN katalog_id IS NULL THEN 'null_key' WHEN entries = 0 THEN 'no_entry' WHEN paths = 0 THEN 'no_name'
        WHEN paths = 1 THEN 'matched' ELSE 'multiplied' END AS outcome,
    count(*) AS n_rows, count(DISTINCT katalog_id) AS n_keys, sum(paths)::BIGINT AS n_paths
FROM specimens GROUP BY ALL
"""
