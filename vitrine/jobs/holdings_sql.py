"""SQL equivalents of the exact (non-approximate) holdings reports."""

from vitrine.jobs import sql_parts as sql

HOLDINGS_BY_TAXON = f"""
WITH specimens AS (
    SELECT *, coalesce(taxon_family, '') AS f, coalesce(genus, '') AS g
    FROM {sql.transform_text_columns(sql.clean, "zoology_specimens")}
    WHERE catalog_number IS NOT NULL {sql.qualify_first_row("source_file, catalog_number")}),
images AS (
    SELECT source_file, catalog_number, min(image_file_name) AS image
    FROM {sql.transform_text_columns(sql.clean, "zoology_images")} GROUP BY ALL)
SELECT CASE grouping(s.source_file, f, g) WHEN 0 THEN 'genus' WHEN 1 THEN 'family' WHEN 3 THEN 'collection'
        ELSE 'total' END AS grain,
    coalesce(s.source_file, '*') AS source_file, coalesce(f, '*') AS family, coalesce(g, '*') AS genus,
    count(*) AS n_specimens, count(type_status) AS n_types, count(image) AS n_imaged,
    count(DISTINCT scientific_name) AS n_names
FROM specimens s LEFT JOIN images USING (source_file, catalog_number)
GROUP BY ROLLUP (s.source_file, f, g) HAVING n_specimens > 0
"""

MONTHLY_PROGRESS = f"""
WITH sheets AS (
    SELECT {sql.clean("herbarium_number")} AS number, strftime({sql.parse_timestamp("skapad")}, '%Y-%m') AS entry_month
    FROM herbarium_sheets WHERE number IS NOT NULL {sql.qualify_first_row("number")}),
images AS (
    SELECT herbarienummer AS number, min(webb_file_ref_large) AS image
    FROM {sql.transform_text_columns(sql.clean, "herbarium_images")} GROUP BY 1)
SELECT entry_month, count(*) AS n_sheets, count(image) AS n_imaged,
    (sum(count(*)) OVER so_far)::BIGINT AS total_sheets,
    sum(count(image)) OVER so_far / sum(count(*)) OVER so_far AS imaged_share
FROM sheets LEFT JOIN images USING (number) WHERE entry_month IS NOT NULL
GROUP BY entry_month WINDOW so_far AS (ORDER BY entry_month)
"""

KEY_COUNTS = """
SELECT source_file, count(*) AS total_rows, count(DISTINCT catalog_number) AS distinct_keys,
    count(DISTINCT [catalog_number]) AS rows_after_dedup, total_rows - distinct_keys AS duplicate_rows
FROM zoology_specimens GROUP BY source_file
"""

NUMBER_GAPS = f"""
WITH used AS (
    SELECT DISTINCT source_file, try_cast(catalog_number AS BIGINT) AS number
    FROM {sql.transform_text_columns(sql.clean, "zoology_specimens")} WHERE regexp_full_match(catalog_number, '[0-9]{{1,18}}'))
SELECT source_file, lag(number, 1, 0) OVER (PARTITION BY source_file ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing
FROM used QUALIFY n_missing > 0
"""

FIELD_PROFILE = f"""
SELECT source_file, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(cell) - count({sql.clean("cell")}) AS n_placeholder, count({sql.clean("cell")}) AS n_filled,
    count(DISTINCT {sql.clean("cell")}) AS n_distinct, max(length(cell))::INT AS max_length
FROM zoology_specimens UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file))))
GROUP BY ALL
"""
