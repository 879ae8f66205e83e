"""Reference SQL for the published datasets."""

from collections.abc import Iterator
from itertools import accumulate

from vitrine.jobs import sql_parts as sql
from vitrine.jobs.cleaning_sql import NUMBERED_ANIMAL_FOSSILS
from vitrine.jobs.publishing import TERM_PATTERNS

_LICENSE = "'http://creativecommons.org/licenses/by/4.0/legalcode' AS license"
_MEDIA_BASE_URL = "https://media.example.org/images?dataset="


def _with_markers_nullified(table: str) -> str:
    return sql.transform_text_columns(sql.unless_marker, table)


def _with_whitespace_cleaned(table: str) -> str:
    return sql.transform_text_columns(sql.tidy, _with_markers_nullified(table))


def _output(query: str) -> str:
    """Format a query's rows for publishing and drop `row_id`."""
    return f"SELECT {sql.published('COLUMNS(* EXCLUDE (row_id))')} FROM ({query})"


def _union_datasets(queries: dict[str, str]) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS dataset, * FROM ({q})" for name, q in queries.items()
    )


def _cryptogam_query(
    dataset: str,
    code: str,
    institution_id: str = "",
    collection_id: str = "",
    kingdom: str = "",
) -> str:
    return f"""
    SELECT row_id, 'HB:{code}:' || registreringsnummer_text AS occurrenceID, 'HB' AS institutionCode,
        '{code}' AS collectionCode, '{institution_id}' AS institutionID, '{collection_id}' AS collectionID,
        registreringsnummer_text AS catalogNumber, aendrad_datum AS modified,
        'PreservedSpecimen' AS basisOfRecord, typ AS typeStatus, annan_etikettinformation AS occurrenceRemarks,
        insamlare AS recordedBy, insamlingsnummer AS recordNumber, insamlingsaar AS year,
        insamlingsmaanad AS month, insamlingsdag AS day,
        {sql.event_date("insamlingsaar", "insamlingsmaanad", "insamlingsdag")} AS eventDate, land AS country,
        provins AS stateProvince, distrikt AS municipality, lokal AS locality,
        webbkoordinat AS verbatimCoordinates, habitat_substrat AS habitat, '{kingdom}' AS kingdom,
        namn_med_auktor AS originalNameUsage, slaekte AS genus, namn AS scientificName,
        auktor AS scientificNameAuthorship
    FROM {_with_whitespace_cleaned("cryptogam_specimens")} s
    LEFT JOIN cryptogam_catalog c ON s.katalog_id IS NOT DISTINCT FROM c.katalog_id
    LEFT JOIN {_with_markers_nullified("cryptogam_names")} ON katalognamns_id IS NOT DISTINCT FROM namn_id
    WHERE source_file = '{dataset}' AND registreringsnummer_text <> ''"""


def _coordinate_expr(axis: str) -> str:
    return f"""concat_ws(' ', {axis}_grader || '°', {axis}_minuter || $$'$$, {axis}_sekunder || $$''$$,
        nullif({axis}_riktning, ''))"""


def _sheet_query(
    is_pollen: str, institution: str, code: str, institution_id: str
) -> str:
    return f"""
    SELECT row_id, 'PhysicalObject' AS type, uppdaterat AS modified, '{institution_id}' AS institutionID,
        '{institution}' AS institutionCode, '' AS collectionID, '{code}' AS collectionCode,
        herbarium_number AS catalogNumber, '{institution}:{code}:' || herbarium_number AS occurrenceID,
        'PreservedSpecimen' AS basisOfRecord, type_status AS typeStatus, label_comments AS occurrenceRemarks,
        collector AS recordedBy, insamlingsnummer AS fieldNumber, startar AS year, startmanad AS month,
        startdag AS day, {sql.event_date("startar", "startmanad", "startdag")} AS eventDate, country,
        province AS stateProvince, parish AS municipality, locality, habitat,
        altitud_min_m AS minimumElevationInMeters, altitud_max_m AS maximumElevationInMeters,
        {_coordinate_expr("latitud")} AS verbatimLatitude, {_coordinate_expr("longitud")} AS verbatimLongitude,
        'Plantae' AS kingdom, s.familj AS family, genus, specie AS specificEpithet,
        s.auktor AS scientificNameAuthorship, infraspec_taxa1 AS infraspecificEpithet,
        slakte_plus_art AS scientificName, basionym AS originalNameUsage
    FROM {_with_whitespace_cleaned("herbarium_sheets")} s
    LEFT JOIN {_with_markers_nullified("herbarium_taxa")} t ON s.art_id IS NOT DISTINCT FROM t.art_id
    WHERE contains(herbarium, 'Pollensamlingen') IS {is_pollen} AND herbarium_number <> ''"""


def _fossil_query(rows: str, extra: str = "") -> str:
    continents = "'Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America'"
    return f"""
    SELECT row_id, 'MUS:PAL:' || coalesce(catalogue_id, 'nan') AS occurrenceID, 'MUS' AS institutionCode,
        'PAL' AS collectionCode, catalogue_id AS catalogNumber, 'FossilSpecimen' AS basisOfRecord,
        date_stamp AS modified, phylum, taxon_class AS class, taxon_order AS "order", taxon_family AS family,
        genus, species AS specificEpithet, authority AS scientificNameAuthorship, type_status AS typeStatus,
        {extra} identified_by AS identifiedBy, identified_year AS dateIdentified, collector AS recordedBy,
        coll_year AS year, {sql.zero_pad("coalesce(coll_month, '')")} AS month,
        {sql.zero_pad("coalesce(coll_day, '')")} AS day, '' AS eventDate,
        if(f.country IN ({continents}), f.country, NULL) AS continent,
        if(f.country IN ({sql.OCEANS}), f.country, water_body) AS waterBody,
        if(f.country IN ({continents}, {sql.OCEANS}), '', f.country) AS country, region_state AS stateProvince,
        county_parish AS county, locality_name || ' - ' || site_name AS locality, latitude AS verbatimLatitude,
        longitude AS verbatimLongitude, lithostratigraphy AS lithostratigraphicTerms,
        period_max AS earliestPeriodOrLowestSystem, epoch_max AS earliestEpochOrLowestSeries,
        stage_max AS earliestAgeOrLowestStage, period_min AS latestPeriodOrHighestSystem,
        epoch_min AS latestEpochOrHighestSeries, stage_min AS latestAgeOrHighestStage,
        {sql.json_object(createdDate=sql.normalize_timestamp("date_stamp"))} AS dynamicProperties
    FROM {rows} f"""


def _finalize_fossils(records: str) -> str:
    with_event_date = f"(SELECT * REPLACE ({sql.event_date('year', 'month', 'day')} AS eventDate) FROM ({records}))"
    deduplicated = f"SELECT * FROM {sql.transform_text_columns(sql.tidy, with_event_date)} {sql.qualify_first_row('occurrenceID')}"
    return f"SELECT * FROM ({deduplicated}) WHERE catalogNumber <> ''"


_PLANT_ROWS = _fossil_query(
    f"(SELECT * FROM {_with_markers_nullified('fossil_records')} WHERE source_file = 'plant_fossils')"
)
_ANIMAL_RECORDS = f"""
    SELECT * EXCLUDE (synonyms) REPLACE (synonyms AS taxonRemarks) FROM (
        SELECT record AS row_id, any_value(COLUMNS(* EXCLUDE (row_id, record)) ORDER BY r.row_id),
            string_agg(r.taxonRemarks, ' | ' ORDER BY r.row_id) AS synonyms
        FROM ({_fossil_query(NUMBERED_ANIMAL_FOSSILS, "record, remark AS taxonRemarks,")}) r GROUP BY record)"""


def _known(column: str, extra_markers: str = "") -> str:
    return f"if({column} IN ('UNKNOWN', 'Unkown', 'Unknown', 'N/A'{extra_markers}), '', {column})"


_CLEANED_PLACE_COLUMNS = f"""{_known("z.country", ", 'UNKNOWN COUNTRY', 'UNDETERMINED COUNTRY'")} AS country,
    {_known("state_province")} AS stateProvince, {sql.trim_pattern(_known("water_body"), ":+")} AS waterBody"""


def _zoology_query(
    dataset: str,
    code: str,
    modified: str,
    place_columns: str,
    rows: str = _with_whitespace_cleaned("zoology_specimens"),
    basis: str = "basis_of_record",
    identified: str = sql.trim_pattern("date_identified", "-+"),
    extra: str = "",
) -> str:
    month = sql.trim_pattern("coll_month", "00+")
    day = sql.trim_pattern("coll_day", "00+")
    return f"""
    SELECT row_id, 'MUS:{code}:' || catalog_number AS occurrenceID, 'MUS' AS institutionCode,
        '{code}' AS collectionCode, catalog_number AS catalogNumber, {basis} AS basisOfRecord,
        scientific_name AS scientificName, genus, taxon_family AS family, type_status AS typeStatus,
        recorded_by AS recordedBy, individual_count AS individualCount, coll_year AS year, {month} AS month,
        {day} AS day, {sql.event_date("coll_year", month, day)} AS eventDate, {identified} AS dateIdentified,
        {modified} AS modified, {place_columns}, locality, verbatim_locality AS verbatimLocality, preservation{extra}
    FROM {rows} z WHERE source_file = '{dataset}' AND catalog_number IS NOT NULL"""


def _bird_or_mammal_query(
    dataset: str, code: str, created_at: str, extra: str = ""
) -> str:
    specimens = _with_whitespace_cleaned("zoology_specimens")
    life_stage_matches = sql.best_key_matches(
        f"SELECT lower(life_stage) AS a FROM {specimens}", sql.LIFE_STAGE_KEYS
    )
    return _zoology_query(
        dataset,
        code,
        sql.normalize_timestamp(created_at),
        "continent AS higherGeography, country, state_province AS stateProvince, water_body AS waterBody",
        rows=f"(SELECT * FROM {specimens} LEFT JOIN {life_stage_matches} ON a = lower(life_stage))",
        extra=f""", 'Animalia' AS kingdom, end_year AS endYear, end_month AS endMonth, end_day AS endDay,
            synonyms, sex, if(score > 80, label, '') AS lifeStage{extra}""",
    )


_CATALOG_NUMBER_FILTER = " AND catalog_number <> '' "
_DEDUP_CLAUSE = " " + sql.qualify_first_row("catalog_number")
_VERTEBRATE_PLACE_COLUMNS = (
    f"{_known('continent')} AS higherGeography, {_CLEANED_PLACE_COLUMNS}"
)
_UNCLEANED_HERPTILES = _zoology_query(
    "herptiles",
    "MUS-Herps",
    "created_date",
    _VERTEBRATE_PLACE_COLUMNS,
    _with_markers_nullified("zoology_specimens"),
    extra=", synonyms",
)

_CRYPTOGAM_ROWS = {
    "algae": _cryptogam_query("algae", "Algae"),
    "fungi": _cryptogam_query("fungi", "HB-Fungi"),
    "mosses": _cryptogam_query(
        "mosses", "HB-Bryophytes", "HB", "urn:example:bryophytes", "Plantae"
    ),
}
SHEET_ROWS = {
    "vascular_plants": _sheet_query(
        "NOT TRUE", "HB", "VascularPlants", "urn:example:hb"
    ),
    "pollen": _sheet_query("TRUE", "MUS", "POLLENREFERENCE", ""),
}

ALGAE, FUNGI, MOSSES = map(_output, _CRYPTOGAM_ROWS.values())
VASCULAR_PLANTS, POLLEN = map(_output, SHEET_ROWS.values())
PLANT_FOSSILS = _output(_finalize_fossils(_PLANT_ROWS))
ANIMAL_FOSSILS = _output(_finalize_fossils(_ANIMAL_RECORDS))
FISH = _output(
    _zoology_query("fish", "MUS-Fish", "created_date", _VERTEBRATE_PLACE_COLUMNS)
    + _CATALOG_NUMBER_FILTER
)
HERPTILES = _output(
    f"SELECT * FROM {sql.transform_text_columns(sql.tidy, f'({_UNCLEANED_HERPTILES})')} WHERE catalogNumber <> ''"
)
_INVERTEBRATE_ROWS = (
    _zoology_query(
        "invertebrates",
        "EVmain",
        "cataloged_date",
        f"continent, {_CLEANED_PLACE_COLUMNS}",
    )
    + _CATALOG_NUMBER_FILTER
)
INVERTEBRATES = _output(_INVERTEBRATE_ROWS)
INVERTEBRATE_TYPES = _output(
    _zoology_query(
        "invertebrate_types",
        "EVtype",
        sql.normalize_timestamp("cataloged_date"),
        f"continent, {_CLEANED_PLACE_COLUMNS}",
        basis="'PreservedSpecimen'",
        identified="date_identified",
    )
    + _CATALOG_NUMBER_FILTER
)
_BIRD_ENTRY_TIME = sql.trim_pattern(sql.trim_pattern("created_date", "00+"), "-+")
BIRDS = _output(
    _bird_or_mammal_query(
        "birds", "Birds", _BIRD_ENTRY_TIME, ", expedition_name AS eventRemarks"
    )
    + _DEDUP_CLAUSE
)
MAMMALS = _output(
    _bird_or_mammal_query("mammals", "Mammals", "created_date")
    + _CATALOG_NUMBER_FILTER
    + _DEDUP_CLAUSE
)

_OCCURRENCES = _union_datasets(
    {
        "algae": ALGAE,
        "fungi": FUNGI,
        "mosses": MOSSES,
        "vascular_plants": VASCULAR_PLANTS,
        "pollen": POLLEN,
        "plant_fossils": PLANT_FOSSILS,
        "animal_fossils": ANIMAL_FOSSILS,
        "fish": FISH,
        "herptiles": HERPTILES,
        "invertebrates": INVERTEBRATES,
        "invertebrate_types": INVERTEBRATE_TYPES,
        "birds": BIRDS,
        "mammals": MAMMALS,
    }
)

ROUTED_SHEETS = f"""
SELECT dataset, row_id, {sql.published("COLUMNS(* EXCLUDE (dataset, row_id))")} FROM (
    SELECT dataset, row_id, occurrenceID, scientificName, eventDate, verbatimLatitude, verbatimLongitude, locality
    FROM ({_union_datasets(SHEET_ROWS)}))
"""

CRYPTOGAM_MEDIA = f"""
SELECT dataset, occurrenceID, '{_MEDIA_BASE_URL}kbo&id=' || webbsoekvaeg1 AS identifier,
    {sql.published("fotograf")} AS creator, {sql.published("bildtext")} AS description, {_LICENSE}
FROM {_with_markers_nullified("cryptogam_images")}
JOIN (SELECT DISTINCT dataset, occurrenceID, catalogNumber FROM ({_union_datasets(_CRYPTOGAM_ROWS)}))
    ON catalogNumber = coalesce(fk_registreringsnummer, 'nan')
WHERE NOT contains(webbsoekvaeg1, 'tumme') AND NOT contains(webbsoekvaeg1, 'stor')
"""

HERBARIUM_MEDIA = f"""
SELECT dataset, occurrenceID, '{_MEDIA_BASE_URL}fbo&id=' || webb_file_ref_large AS identifier,
    {sql.published("imaged_by")} AS creator, {_LICENSE}
FROM (SELECT * FROM {_with_markers_nullified("herbarium_images")} {sql.qualify_first_row("webb_file_ref_large")})
JOIN (SELECT DISTINCT dataset, occurrenceID, catalogNumber FROM ({_union_datasets(SHEET_ROWS)}))
    ON catalogNumber = coalesce(herbarienummer, 'nan')
WHERE webb_file_ref_large IS NOT NULL
"""

FOSSIL_MEDIA = f"""
WITH animals AS (SELECT * FROM {_with_markers_nullified("fossil_records")} WHERE source_file = 'animal_fossils'),
names AS (
    SELECT 'MUS:PAL:' || catalogue_id AS occurrenceID, trim(unnest(string_split(associated_media, '/')), ' ') AS name
    FROM {sql.transform_text_columns(sql.tidy, "animals")} WHERE catalogue_id <> '' AND associated_media <> '')
SELECT occurrenceID, if(name = '', '', '{_MEDIA_BASE_URL}pal&id=' || name) AS identifier, 'StillImage' AS type, {_LICENSE}
FROM names
WHERE NOT contains(name, 'thumb') AND occurrenceID IN (SELECT {sql.tidy("'MUS:PAL:' || catalogue_id")} FROM animals)
"""

ZOOLOGY_MEDIA = f"""
WITH numbers AS (
    SELECT DISTINCT source_file, nullif({sql.tidy("catalog_number")}, '') AS number
    FROM {_with_markers_nullified("zoology_specimens")}
    WHERE NOT (source_file = 'herptiles' AND regexp_matches(catalog_number, '^{sql.SPACE_PATTERN}')))
SELECT i.source_file AS dataset, 'MUS:' || code || ':' || number AS occurrenceID,
    if(image_file_name <> '', '{_MEDIA_BASE_URL}' || tag || '&id=Full_size/' || image_file_name, '') AS identifier,
    'StillImage' AS type, {_LICENSE}
FROM {_with_whitespace_cleaned("zoology_images")} i
JOIN (VALUES ('fish', 'MUS-Fish', 'fish'), ('herptiles', 'MUS-Herps', 'herps'), ('invertebrates', 'EVmain', 'ev'),
    ('invertebrate_types', 'EVtype', 'et')) d(source_file, code, tag) USING (source_file)
JOIN numbers ON numbers.source_file = i.source_file AND number = coalesce(catalog_number, 'nan')
"""

DATASET_COUNTS = f"""
WITH media AS (
    ({CRYPTOGAM_MEDIA}) UNION ALL BY NAME ({HERBARIUM_MEDIA}) UNION ALL BY NAME ({ZOOLOGY_MEDIA})
    UNION ALL BY NAME {_union_datasets({"animal_fossils": FOSSIL_MEDIA})}),
published AS (
    SELECT dataset, occurrenceID AS id FROM ({_OCCURRENCES})
    UNION ALL BY NAME SELECT dataset, identifier FROM media
    UNION ALL BY NAME SELECT unnest(['algae', 'fungi', 'mosses', 'vascular_plants', 'pollen', 'plant_fossils',
        'animal_fossils', 'fish', 'herptiles', 'invertebrates', 'invertebrate_types', 'birds', 'mammals']) AS dataset)
SELECT dataset, count(id) AS occurrence_rows, count(DISTINCT id) AS distinct_ids, count(identifier) AS media_rows,
    count(nullif(identifier, '')) AS archived_media
FROM published GROUP BY dataset
"""

OUTPUTS_WITHOUT_MEDIA = f"""
SELECT 'occurrence' AS output_name, count(*) AS row_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE {FISH})) AS header_fields, true AS in_archive
FROM ({FISH})
UNION ALL SELECT 'multimedia', 0, 'catalogNumber,identifier,occurrenceID', false
"""

ARCHIVED_RECORDS = f"""
SELECT 'Occurrence' AS row_type, occurrenceID, scientificName, eventDate, locality
FROM ({_output(_INVERTEBRATE_ROWS + _DEDUP_CLAUSE)})
UNION ALL BY NAME
SELECT 'Multimedia' AS row_type, occurrenceID, identifier FROM ({ZOOLOGY_MEDIA})
WHERE dataset = 'invertebrates' AND identifier <> ''
"""

MUSEUM_INDEX = f"""
SELECT dataset, occurrenceID, basisOfRecord, scientificName, family, genus, typeStatus, recordedBy, eventDate,
    country, locality
FROM ({_OCCURRENCES})
"""

_TERM_PATTERN_VALUES = ", ".join(
    f"('{term}', '{pattern}')" for term, pattern in TERM_PATTERNS.items()
)
TERM_VIOLATIONS = f"""
SELECT dataset, term, count(*) AS n_rows, count(*) FILTER (cell = '') AS n_blank,
    count(*) FILTER (misfit) AS n_malformed, min(cell) FILTER (misfit) AS example
FROM (
    SELECT dataset, term, cell, cell <> '' AND NOT regexp_full_match(cell, shape) AS misfit
    FROM (FROM ({_OCCURRENCES}) UNPIVOT (cell FOR term IN ({", ".join(TERM_PATTERNS)})))
    JOIN (VALUES {_TERM_PATTERN_VALUES}) s(term, shape) USING (term))
GROUP BY ALL
"""

PUBLISHABLE_SPECIMENS = f"""
WITH first_rows AS (
    SELECT * FROM ({_union_datasets(_CRYPTOGAM_ROWS)}) QUALIFY row_id = min(row_id) OVER (PARTITION BY dataset, occurrenceID))
SELECT dataset, occurrenceID, {sql.published("min(eventDate)")} AS eventDate,
    coalesce(min(nullif({sql.published("scientificName")}, '')), '') AS scientificName,
    count(DISTINCT identifier) AS n_images
FROM first_rows LEFT JOIN ({CRYPTOGAM_MEDIA}) USING (dataset, occurrenceID)
GROUP BY dataset, occurrenceID
"""

_JOIN_FANOUT_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, row_id, occurrenceID, count(*) AS n FROM ({query}) GROUP BY ALL"
    for name, query in (_CRYPTOGAM_ROWS | SHEET_ROWS).items()
)
ROW_OUTCOMES = f"""
WITH codes(dataset, code) AS (
    VALUES ('fish', 'MUS-Fish'), ('herptiles', 'MUS-Herps'), ('invertebrates', 'EVmain'),
        ('invertebrate_types', 'EVtype'), ('birds', 'Birds'), ('mammals', 'Mammals')
), assigned AS (
    SELECT 'cryptogam_specimens' AS source_table, row_id,
        if(source_file IN ('algae', 'fungi', 'mosses'), source_file, NULL) AS dataset FROM cryptogam_specimens
    UNION ALL SELECT 'herbarium_sheets', row_id,
        if(contains(herbarium, 'Pollensamlingen'), 'pollen', 'vascular_plants') FROM herbarium_sheets
    UNION ALL SELECT 'fossil_records', row_id,
        if(source_file IN ('animal_fossils', 'plant_fossils'), source_file, NULL) FROM fossil_records
    UNION ALL SELECT 'zoology_specimens', row_id, dataset
        FROM zoology_specimens LEFT JOIN codes ON source_file = dataset
), numbered AS (
    SELECT source_file AS dataset, row_id, 'PAL' AS code, if(source_file = 'plant_fossils', catalogue_id,
        last_value(catalogue_id IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_id)) AS number
    FROM {_with_markers_nullified("fossil_records")}
    UNION ALL SELECT dataset, row_id, code, catalog_number
    FROM {_with_markers_nullified("zoology_specimens")} JOIN codes ON source_file = dataset
), records AS (
    SELECT dataset, row_id, code, number,
        if(code = 'PAL' OR dataset = 'herptiles', {sql.tidy("'MUS:' || code || ':' || coalesce(number, 'nan')")},
            'MUS:' || code || ':' || {sql.tidy("number")}) AS occurrenceID,
        if(dataset = 'animal_fossils', min(row_id) OVER (PARTITION BY dataset, number), row_id) AS record
    FROM numbered WHERE number IS NOT NULL OR dataset = 'plant_fossils'
), placed AS (
    SELECT *, 1 AS n, first(row_id) OVER rivals AS kept FROM records
    WINDOW rivals AS (
        PARTITION BY dataset, occurrenceID, if(code IN ('Birds', 'Mammals', 'PAL'), 0, row_id)
        ORDER BY if(dataset = 'animal_fossils', number, ''), row_id)
    -- Birds are filtered before they are tidied, so a number of white space stays.
    QUALIFY first({sql.tidy("number")}) OVER rivals <> '' OR dataset = 'birds'
    UNION ALL BY NAME SELECT *, row_id AS record, row_id AS kept FROM ({_JOIN_FANOUT_COUNTS})
)
SELECT source_table, row_id, dataset,
    CASE WHEN dataset IS NULL THEN 'no_dataset' WHEN kept IS NULL THEN 'no_number' WHEN kept <> record THEN 'repeat'
        WHEN record <> row_id THEN 'folded' ELSE 'published' END AS outcome,
    occurrenceID, kept AS kept_row_id, if(outcome = 'published', n, 0) AS output_rows
FROM assigned LEFT JOIN placed USING (dataset, row_id)
"""

ARCHIVED_PLANTS = f"""
SELECT unnest(['single', 'volumes']) AS archive_form, row_type, occurrenceID, identifier, eventDate, locality FROM (
    SELECT 'Occurrence' AS row_type, occurrenceID, '' AS identifier, eventDate, locality
    FROM ({_output(f"{SHEET_ROWS['vascular_plants']} {sql.qualify_first_row('herbarium_number')}")})
    UNION ALL BY NAME
    SELECT 'Multimedia' AS row_type, occurrenceID, identifier FROM ({HERBARIUM_MEDIA}) WHERE dataset <> 'pollen')
"""

RECOVERED_FISH = f"""
WITH fish AS (SELECT occurrenceID AS id FROM ({FISH})),
images AS (SELECT occurrenceID AS id, identifier FROM ({ZOOLOGY_MEDIA}) WHERE dataset = 'fish'),
held(target, id) AS (
    SELECT 'occurrence_file', id FROM fish UNION ALL SELECT 'multimedia_file', id FROM images
    UNION ALL SELECT 'archive_media', id FROM images WHERE identifier <> ''
    UNION ALL SELECT DISTINCT unnest(['archive_core', 'occurrence_table']), id FROM fish)
SELECT "checkpoint", target, code || id[4:] AS occurrenceID, count(*) AS n_records FROM (
    SELECT 'after_failure' AS "checkpoint", 'OLD' AS code, * FROM held
    UNION ALL SELECT 'after_restart', 'MUS', * FROM held
    UNION ALL SELECT 'after_restart', 'OLD', * FROM held WHERE target = 'occurrence_table')
GROUP BY ALL
"""


def _steps(dataset: str, output: str, **step_relations: str) -> list[str]:
    """Build one query per step that counts its output rows."""
    return [
        f"SELECT '{dataset}', '{output}', {step_no}, '{step_name}', count(*) FROM {relation}"
        for step_no, (step_name, relation) in enumerate(step_relations.items(), 1)
    ]


def _build_filter_stages(rows: str, **conditions: str) -> dict[str, str]:
    """Map step names to relations, starting with the input and applying the filters cumulatively."""
    return dict(
        zip(
            ["read", *conditions],
            accumulate(conditions.values(), "(FROM {} WHERE {})".format, initial=rows),
        )
    )


def _export_query(table: str, source_file: str) -> str:
    return (
        f"(FROM {_with_markers_nullified(table)} WHERE source_file = '{source_file}')"
    )


def _media_steps(dataset: str, **step_relations: str) -> list[str]:
    dataset_media = f"media WHERE dataset = '{dataset}'"
    return _steps(
        dataset,
        "multimedia",
        **step_relations,
        drop_orphans=dataset_media,
        archive=f"{dataset_media} AND identifier <> ''",
    )


def _iter_step_count_queries() -> Iterator[str]:
    def is_non_blank(column: str) -> str:
        return f"{sql.tidy(column)} <> ''"

    def select_distinct(rows: str, expr: str) -> str:
        return f"(SELECT DISTINCT {expr} FROM {rows})"

    for dataset, query in _CRYPTOGAM_ROWS.items():
        filter_steps = _build_filter_stages(
            _export_query("cryptogam_specimens", dataset),
            drop_blank=is_non_blank("registreringsnummer_text"),
        )
        join_condition = "s.katalog_id IS NOT DISTINCT FROM c.katalog_id"
        with_catalog = f"{filter_steps['drop_blank']} s LEFT JOIN cryptogam_catalog c ON {join_condition}"
        yield from _steps(
            dataset,
            "occurrence",
            **filter_steps,
            join_catalog=with_catalog,
            join_names=f"({query})",
        )
        size_filters = {
            f"drop_{size}": f"contains(webbsoekvaeg1, '{size}') IS NOT TRUE"
            for size in ("tumme", "stor")
        }
        image_steps = _build_filter_stages(
            _with_markers_nullified("cryptogam_images"),
            **size_filters,
            drop_no_file="webbsoekvaeg1 IS NOT NULL",
        )
        yield from _media_steps(dataset, **image_steps)

    is_pollen = "contains(herbarium, 'Pollensamlingen')"
    blank_filter = {"drop_blank": is_non_blank("herbarium_number")}
    sheet_filters = [
        blank_filter | {"drop_pollen": f"{is_pollen} IS NOT TRUE"},
        {"keep_pollen": is_pollen} | blank_filter,
    ]
    distinct_files = select_distinct(
        _with_markers_nullified("herbarium_images"), "webb_file_ref_large AS file"
    )
    for (dataset, query), filters in zip(SHEET_ROWS.items(), sheet_filters):
        yield from _steps(
            dataset,
            "occurrence",
            **_build_filter_stages(
                _with_markers_nullified("herbarium_sheets"), **filters
            ),
            join_names=f"({query})",
        )
        image_steps = {
            "drop_repeats": distinct_files,
            "drop_no_file": f"{distinct_files} WHERE file IS NOT NULL",
        }
        yield from _media_steps(dataset, read="herbarium_images", **image_steps)

    plants, animals = (
        _export_query("fossil_records", dataset)
        for dataset in ("plant_fossils", "animal_fossils")
    )
    animal_ids = select_distinct(
        f"{animals} WHERE catalogue_id IS NOT NULL", "catalogue_id"
    )
    fossil_id = sql.tidy("'MUS:PAL:' || coalesce(catalogue_id, 'nan')")
    final_steps = {
        "drop_repeats": select_distinct(plants, fossil_id),
        "drop_blank": f"({PLANT_FOSSILS})",
    }
    yield from _steps("plant_fossils", "occurrence", read=plants, **final_steps)
    final_steps = {
        "drop_repeats": select_distinct(animal_ids, fossil_id),
        "drop_blank": f"({ANIMAL_FOSSILS})",
    }
    yield from _steps(
        "animal_fossils",
        "occurrence",
        read=animals,
        fold_records=animal_ids,
        **final_steps,
    )
    media_filter_steps = _build_filter_stages(
        animals,
        drop_blank=is_non_blank("catalogue_id"),
        drop_no_file=is_non_blank("associated_media"),
    )
    exploded_files = f"(SELECT unnest(string_split(associated_media, '/')) AS name FROM {media_filter_steps['drop_no_file']})"
    image_steps = {
        "split_files": exploded_files,
        "drop_thumb": f"{exploded_files} WHERE NOT contains(name, 'thumb')",
    }
    yield from _media_steps("animal_fossils", **media_filter_steps, **image_steps)

    for dataset in (
        "fish",
        "herptiles",
        "invertebrates",
        "invertebrate_types",
        "birds",
        "mammals",
    ):
        condition = (
            "catalog_number IS NOT NULL"
            if dataset == "birds"
            else is_non_blank("catalog_number")
        )
        filter_steps = _build_filter_stages(
            _export_query("zoology_specimens", dataset), drop_blank=condition
        )
        if dataset in ("birds", "mammals"):
            filter_steps["drop_repeats"] = select_distinct(
                filter_steps["drop_blank"], sql.tidy("catalog_number")
            )
        else:
            yield from _media_steps(
                dataset, read=_export_query("zoology_images", dataset)
            )
        yield from _steps(dataset, "occurrence", **filter_steps)


ROWS_PER_PUBLISHING_STEP = f"""
WITH media AS MATERIALIZED (
    ({CRYPTOGAM_MEDIA}) UNION ALL BY NAME ({HERBARIUM_MEDIA}) UNION ALL BY NAME ({ZOOLOGY_MEDIA})
    UNION ALL BY NAME {_union_datasets({"animal_fossils": FOSSIL_MEDIA})}),
steps(dataset, output_name, step_no, step_name, rows_out) AS ({" UNION ALL ".join(_iter_step_count_queries())})
SELECT * EXCLUDE (rows_out),
    lag(rows_out, 1, rows_out) OVER (PARTITION BY dataset, output_name ORDER BY step_no) AS rows_in, rows_out
FROM steps
"""
