"""SQL equivalents of the determination history, accepted name and synonym group jobs."""

from vitrine.jobs import sql_parts as sql
from vitrine.jobs.cleaning_sql import NUMBERED_ANIMAL_FOSSILS

DETERMINATIONS = rf"""
WITH namings AS (
    SELECT registreringsnummer AS catalogNumber, artnamn_med_auktor AS scientificName, bestaemmare AS identifiedBy,
        if(regexp_full_match(aartal, '\d{{4}}(\.0)?'), aartal[:4], NULL)::INT AS identified_year,
        min(row_id) AS first_row
    FROM {sql.transform_text_columns(sql.clean, "cryptogam_determinations")}
    WHERE scientificName IS NOT NULL
        AND registreringsnummer IN (SELECT {sql.clean("registreringsnummer_text")} FROM cryptogam_specimens)
    GROUP BY ALL)
SELECT catalogNumber, (row_number() OVER history)::INT AS determination_no, scientificName, identifiedBy,
    identified_year, lag(scientificName) OVER history AS previous_name,
    lead(first_row) OVER history IS NULL AS is_current
FROM namings WINDOW history AS (PARTITION BY catalogNumber ORDER BY identified_year NULLS FIRST, first_row)
"""

ACCEPTED_NAMES = """
WITH RECURSIVE links AS (
    SELECT namn_id, min(ersatt_av_id) AS successor FROM cryptogam_names WHERE namn_id IS NOT NULL GROUP BY 1),
resolved(namn_id, accepted_id, hops) AS (
    SELECT namn_id, if(successor IS NULL, namn_id, NULL), if(successor IS NULL, 0, NULL)::BIGINT
    FROM links WHERE successor IS NULL OR successor NOT IN (SELECT namn_id FROM links)
    UNION ALL
    SELECT links.namn_id, accepted_id, hops + 1 FROM links JOIN resolved ON successor = resolved.namn_id)
SELECT links.namn_id,
    CASE WHEN hops = 0 THEN 'accepted' WHEN hops > 0 THEN 'synonym' WHEN resolved.namn_id IS NULL THEN 'loop'
        ELSE 'broken' END AS status,
    accepted_id, hops
FROM links LEFT JOIN resolved ON links.namn_id = resolved.namn_id
"""

SYNONYM_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT * FROM (
        SELECT record, unnest([
            {sql.clean("genus")} || ' ' || {sql.clean("species")}, {sql.clean("species_name")}]) AS name
        FROM {NUMBERED_ANIMAL_FOSSILS})
    WHERE contains(name, ' ')),
labels(name, label) USING KEY (name) AS (
    SELECT DISTINCT name, name FROM uses
    UNION ALL
    SELECT uses.name, min(offered)
    FROM (SELECT record, min(label) AS offered FROM labels JOIN uses USING (name) GROUP BY record)
    JOIN uses USING (record) JOIN recurring.labels known ON known.name = uses.name
    WHERE offered < known.label GROUP BY uses.name)
SELECT name AS taxon_name, label AS group_name, count(*) OVER (PARTITION BY label) AS group_size FROM labels
"""
