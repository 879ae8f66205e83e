"""Reference SQL for the data quality reports."""

from vitrine.jobs import sql_parts as sql
from vitrine.jobs.cleaning_sql import LIFE_STAGE_MATCHES, SEX_MATCHES

_SHEETS = sql.transform_text_columns(sql.clean, "herbarium_sheets")
_EVENT_DATE = sql.event_date("startar", "startmanad", "startdag")


def _decimal_degrees_expr(
    axis: str, positive_direction: str, negative_direction: str, max_degrees: int
) -> str:
    parts = f"[{axis}_grader, coalesce({axis}_minuter, '0'), coalesce({axis}_sekunder, '0')]"
    numeric_parts = rf"list_transform({parts}, lambda x: if(regexp_full_match(x, '\d+(\.\d+)?'), x, NULL)::DOUBLE)"
    magnitude = "n[1] + n[2] / 60 + n[3] / 3600"
    sign = f"""CASE WHEN {axis}_riktning IN ('{positive_direction}', lower('{positive_direction}')) THEN 1
        WHEN {axis}_riktning IN ('{negative_direction}', lower('{negative_direction}')) THEN -1 END"""
    return f"{sign} * " + sql.let(
        "n",
        numeric_parts,
        f"if(n[2] < 60 AND n[3] < 60 AND {magnitude} <= {max_degrees}, {magnitude}, NULL)",
    )


DECIMAL_POSITIONS = f"""
SELECT row_id, if(lon IS NULL, NULL, lat) AS decimalLatitude, if(lat IS NULL, NULL, lon) AS decimalLongitude,
    CASE WHEN any_part IS NULL THEN 'missing' WHEN lat + lon IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM (
    SELECT row_id, {_decimal_degrees_expr("latitud", "N", "S", 90)} AS lat, {_decimal_degrees_expr("longitud", "E", "W", 180)} AS lon,
        coalesce(*COLUMNS('^(lat|long)itud_')) AS any_part
    FROM {_SHEETS})
"""

COORDINATE_OUTLIERS = f"""
WITH points AS (
    SELECT row_id, lower(country) AS country, lower(province) AS province, decimalLatitude AS lat,
        decimalLongitude AS lon
    FROM {_SHEETS} JOIN ({DECIMAL_POSITIONS}) USING (row_id) WHERE status = 'ok'),
centres AS (
    SELECT country, province, list(lat ORDER BY lat)[(count(*) + 1) // 2] AS centre_latitude,
        list(lon ORDER BY lon)[(count(*) + 1) // 2] AS centre_longitude
    FROM points GROUP BY ALL HAVING count(*) >= 5)
SELECT row_id, country, province, centre_latitude, centre_longitude,
    2 * 6371 * asin(least(1, sqrt(sin(radians(centre_latitude - lat) / 2) ^ 2 + cos(radians(lat))
        * cos(radians(centre_latitude)) * sin(radians(centre_longitude - lon) / 2) ^ 2))) AS distance_km
FROM points JOIN centres USING (country, province) WHERE distance_km > 500
"""

DATE_ISSUES = rf"""
WITH dates AS (SELECT row_id, herbarium_number AS catalogNumber, {_EVENT_DATE} AS eventDate FROM {_SHEETS}),
days AS (SELECT *, try_cast((eventDate || '-01-01')[:10] AS DATE) AS first_day FROM dates WHERE eventDate <> '')
SELECT row_id, catalogNumber, eventDate,
    CASE WHEN NOT regexp_full_match(eventDate, '\d{{4}}(-\d\d(-\d\d)?)?') THEN 'malformed'
        WHEN eventDate LIKE '0000%' OR first_day IS NULL THEN 'impossible'
        WHEN first_day > {sql.parse_timestamp("skapad")}::DATE THEN 'after_entry' END AS issue
FROM days JOIN herbarium_sheets USING (row_id) WHERE issue IS NOT NULL
"""


def _vocabulary_mapping_query(
    field: str, matches: str, threshold: int, fallback: str
) -> str:
    return f"""
    SELECT '{field}' AS field_name, a AS typed_value, count(*) AS n_rows, key AS best_key, score,
        if(score > {threshold}, label, '{fallback}') AS standard_value,
        CASE WHEN a = key THEN 'exact' WHEN score > {threshold} THEN 'fuzzy' ELSE 'unmatched' END AS match_type
    FROM zoology_specimens JOIN {matches} ON a = lower({sql.strip(field)}) GROUP BY ALL"""


VOCABULARY_MAPPINGS = f"""
{_vocabulary_mapping_query("sex", SEX_MATCHES, 60, "Unknown")} UNION ALL {_vocabulary_mapping_query("life_stage", LIFE_STAGE_MATCHES, 80, "")}
"""

_COMPARED_COLUMNS = ("scientific_name", "recorded_by", "locality", "date_identified")
CONFLICTING_DUPLICATES = f"""
SELECT source_file, catalog_number AS catalogNumber, count(*) AS n_rows, min(row_id) AS kept_row_id,
    count(DISTINCT [{", ".join(_COMPARED_COLUMNS)}]) AS n_versions,
    concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS)})
        AS conflicting_fields
FROM {sql.transform_text_columns(sql.clean, "zoology_specimens")} WHERE catalog_number IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

SHARED_COLLECTING_EVENTS = f"""
SELECT lower(s.collector) AS collector, lower(insamlingsnummer) AS fieldNumber, eventDate, count(*) AS n_sheets,
    count(DISTINCT art_id) AS n_taxa, string_agg(herbarium_number, ' | ' ORDER BY herbarium_number) AS catalog_numbers
FROM (
    SELECT *, {_EVENT_DATE} AS eventDate FROM {_SHEETS}
    WHERE herbarium_number IS NOT NULL {sql.qualify_first_row("herbarium_number")}) s
WHERE s.collector IS NOT NULL AND eventDate <> '' AND regexp_matches(insamlingsnummer, '[0-9]')
GROUP BY 1, 2, 3 HAVING n_sheets > 1
"""

ORPHAN_IMAGES = f"""
WITH numbers AS (
    SELECT DISTINCT {sql.tidy(sql.unless_marker("herbarium_number"))} AS number
    FROM herbarium_sheets WHERE number <> ''),
orphans AS (
    SELECT *, {sql.tidy(sql.unless_marker("herbarienummer"))} AS tidied
    FROM herbarium_images ANTI JOIN numbers ON number = {sql.unless_marker("herbarienummer")})
SELECT row_id, herbarienummer, webb_file_ref_large,
    CASE WHEN coalesce(min(tidied), '') = '' THEN 'no_number' WHEN count(number) > 0 THEN 'near_match'
        ELSE 'no_sheet' END AS reason,
    min(number) AS suggested_number
FROM orphans LEFT JOIN numbers ON lower(number) = lower(tidied) GROUP BY 1, 2, 3
"""

CONFLICTING_FILE_REFS = f"""
SELECT file_ref, n_rows, len(numbers) AS n_numbers, kept_number,
    array_to_string(list_filter(numbers, lambda number: number <> kept_number), ' | ') AS lost_numbers
FROM (
    SELECT webb_file_ref_large AS file_ref, count(*) AS n_rows, arg_min(herbarienummer, row_id) AS kept_number,
        list_sort(list(DISTINCT herbarienummer)) AS numbers
    FROM {sql.transform_text_columns(sql.clean, "herbarium_images")}
    WHERE file_ref IS NOT NULL AND herbarienummer IS NOT NULL GROUP BY 1)
WHERE n_numbers > 1
"""
