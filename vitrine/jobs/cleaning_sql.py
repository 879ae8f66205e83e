"""SQL equivalents of the cleaning jobs."""

from vitrine.jobs import sql_parts as sql

EVENT_DATES = f"""
SELECT row_id, {sql.event_date("startar", "startmanad", "startdag")} AS eventDate FROM herbarium_sheets
"""

EDIT_TIMES = f"SELECT row_id, {sql.normalize_timestamp('uppdaterat')} AS modified FROM herbarium_sheets"

TRIMMED_VALUES = f"""
SELECT row_id, {sql.trim_pattern("water_body", ":+")} AS waterBody, {sql.trim_pattern("coll_month", "00+")} AS month,
    {sql.trim_pattern("date_identified", "-+")} AS dateIdentified,
    {sql.trim_pattern(sql.trim_pattern("created_date", "00+"), "-+")} AS modified
FROM zoology_specimens
"""

SEX_MATCHES = sql.best_key_matches(
    f"SELECT lower({sql.strip('sex')}) AS a FROM zoology_specimens", sql.SEX_KEYS
)
LIFE_STAGE_MATCHES = sql.best_key_matches(
    f"SELECT lower({sql.strip('life_stage')}) AS a FROM zoology_specimens",
    sql.LIFE_STAGE_KEYS,
)

SEX_LABELS = f"""
SELECT row_id, coalesce({sql.strip("z.sex")}, '') AS sex,
    CASE WHEN a IS NULL THEN '' WHEN score > 60 THEN label ELSE 'Unknown' END AS sex_p
FROM zoology_specimens z LEFT JOIN {SEX_MATCHES} ON a = lower({sql.strip("z.sex")})
"""

LIFE_STAGE_LABELS = f"""
SELECT row_id, if(score > 80, label, '') AS lifeStage
FROM zoology_specimens LEFT JOIN {LIFE_STAGE_MATCHES} ON a = lower({sql.strip("life_stage")})
"""

MERGED_LOCALITIES = f"""
WITH texts AS (
    SELECT row_id, coalesce(locality, '') AS a, coalesce(verbatim_locality, '') AS b FROM zoology_specimens)
SELECT row_id,
    CASE WHEN a = b THEN a WHEN score >= 80 THEN b ELSE {sql.strip("a || ' ' || b")} END AS merged_locality
FROM texts LEFT JOIN {sql.score_pairs("SELECT * FROM texts WHERE a <> b")} USING (a, b)
"""

CLEAN_COORDINATES = rf"""
SELECT row_id, array_to_string(list_transform(string_split(coalesce({sql.tidy("webbkoordinat")}, ''), ' '),
    lambda token: {sql.let(
        "g",
        r"regexp_extract(token, $$^(\d+)°(\d*)'(\d*)''?([NSEW])$$, ['d', 'm', 's', 'side'])",
        "CASE WHEN g.d = '' THEN token WHEN g.m = '' THEN g.d || '°' || g.side "
        "WHEN g.s = '' THEN g.d || '°' || g.m || $$'$$ || g.side "
        "ELSE g.d || '°' || g.m || $$'$$ || g.s || $$''$$ || g.side END",
    )}), ' ') AS verbatimCoordinates
FROM cryptogam_specimens
"""

_PROPERTIES = sql.json_object(
    expeditionName="expedition_name",
    endDay="end_day",
    endMonth="end_month",
    endYear="end_year",
    preservation="preservation",
    synonyms="synonyms",
    stationNumber="station_number",
)
PACKED_PROPERTIES = (
    f"SELECT row_id, {_PROPERTIES} AS dynamicProperties FROM zoology_specimens"
)

COLLECTOR_NAMES = f"""
SELECT row_id, generate_subscripts(tokens, 1)::INT AS token_no, {sql.strip("unnest(tokens)")} AS collector_name
FROM (SELECT row_id, coalesce(string_split_regex(collector, ';| & | et '), [NULL]) AS tokens FROM herbarium_sheets)
"""

REPAIRED_PLACES = f"""
SELECT row_id,
    coalesce(nullif(if(z.water_body IN ({sql.OCEANS}), z.water_body, z.continent), 'Unkown'), 'Unknown') AS continent,
    coalesce(nullif(z.country, 'Unkown'), 'Unknown') AS country,
    if(z.state_province = 'UNKNOWN COUNTRY', '', z.state_province) AS state_province,
    if(z.water_body IN ({sql.OCEANS}), '', z.water_body) AS water_body,
    if(z.state_province = 'UNKNOWN COUNTRY', z.state_province, NULL) AS locationRemarks
FROM zoology_specimens z
"""

SHEETS_WITH_DIRECTIONS = """
SELECT row_id, herbarium_number, locality, label_comments FROM herbarium_sheets
WHERE regexp_matches(locality, '[0-9]+ k?m [NS][EW]? of')
    AND regexp_matches(label_comments, 'doubtful|unclear') IS NOT TRUE
"""

VOUCHER_SHEETS = f"""
SELECT row_id, art_id, source_file, herbarium_number, collector, locality FROM herbarium_sheets
{sql.qualify_first_row("art_id")}
"""

FILLED_NUMBERS = f"SELECT row_id, catalogue_id, {sql.filled('catalogue_id')} AS filled_id FROM fossil_records"

NUMBERED_ANIMAL_FOSSILS = f"""(
    SELECT *, {sql.filled("catalogue_id")} AS record,
        trim(coalesce(species_name, '') || ', ' || coalesce(author, ''), ', ') AS remark
    FROM {sql.transform_text_columns(sql.unless_marker, "fossil_records")}
    WHERE source_file = 'animal_fossils' QUALIFY record IS NOT NULL)"""

MERGED_FOSSILS = f"""
SELECT record AS catalogNumber, count(*) AS n_rows, any_value(genus ORDER BY row_id) AS genus,
    any_value(type_status ORDER BY row_id) AS type_status,
    any_value(identified_by ORDER BY row_id) AS identified_by,
    any_value(coalesce(species_name, '') ORDER BY row_id) AS species_name,
    string_agg(remark, ' | ' ORDER BY row_id) AS taxonRemarks
FROM {NUMBERED_ANIMAL_FOSSILS} GROUP BY record
"""

RECIPE_IMAGES = """
SELECT row_id, 'MUS:' || source_file || ':' || catalog_number AS occurrenceID,
    if(image_file_name <> '', 'Full_size/' || image_file_name, image_file_name) AS identifier,
    z.thumb_path AS image_path, z.image_path AS thumb_path, 'pending' AS thumb_file_name
FROM zoology_images z WHERE catalog_number <> ''
"""

WITHHELD_LOCALITIES = f"""
SELECT row_id, registreringsnummer_text AS catalogNumber, typ AS typeStatus,
    if(typ <> '', 'withheld', lokal) AS locality, if(typ <> '', 'withheld', webbkoordinat) AS verbatimCoordinates
FROM {sql.transform_text_columns(sql.tidy, "cryptogam_specimens")} WHERE registreringsnummer_text <> ''
"""

ROWS_PER_STEP = f"""
WITH sheets AS (
    SELECT nullif({sql.tidy(sql.unless_marker("herbarium_number"))}, '') AS number,
        if(contains(herbarium, 'Pollensamlingen'), NULL, number) AS plant
    FROM herbarium_sheets),
kept AS (SELECT [count(*), count(*), count(*), count(number), count(plant), count(DISTINCT plant)] AS n FROM sheets)
SELECT step_no, ['read', 'tidy', 'drop_blank', 'drop_pollen', 'drop_repeats'][step_no] AS step_name,
    n[step_no] AS rows_in, n[step_no + 1] AS rows_out, rows_in - rows_out AS rows_dropped
FROM (SELECT n, unnest([1, 2, 3, 4, 5]) AS step_no FROM kept)
"""
