"""SQL equivalent of the grid counts for distribution maps."""

from vitrine.jobs import publishing_sql as published
from vitrine.jobs import sql_parts as sql

_POSITIONS = {
    "verbatimCoordinates": (published.ALGAE, published.FUNGI, published.MOSSES),
    "verbatimLatitude || verbatimLongitude": (
        published.VASCULAR_PLANTS,
        published.POLLEN,
    ),
}
_PLANTS = " UNION ALL ".join(
    f"SELECT occurrenceID, scientificName AS name, year, {coordinates_expr} AS place FROM ({query})"
    for coordinates_expr, queries in _POSITIONS.items()
    for query in queries
)
_ANGLE_PATTERN = r"(\d{1,3})(?:\.0)?°[\d.']*"

SPECIMENS_PER_GRID_CELL = rf"""
WITH parsed AS (
    SELECT *, regexp_extract(regexp_replace(place, '{sql.SPACE_PATTERN}', '', 'g'),
        $re$^{_ANGLE_PATTERN}([NSns])[,/]?{_ANGLE_PATTERN}([EWew])\z$re$, ['lat', 'ns', 'lon', 'ew']) AS p
    FROM ({_PLANTS})
), located AS (
    SELECT occurrenceID, coalesce({sql.clean("name")}, '') AS scientificName,
        upper(concat(try_cast(p.lat AS INT), p.ns, ' ', try_cast(p.lon AS INT), p.ew)) AS grid_cell,
        if(regexp_full_match(year, '\d{{4}}(\.0)?'), try_cast(year[:4] AS INT) // 10 * 10, -1) AS decade
    FROM parsed WHERE try_cast(p.lat AS INT) < 90 AND try_cast(p.lon AS INT) < 180
)
SELECT scientificName, grid_cell, decade, count(DISTINCT occurrenceID) AS n_specimens, effort_specimens
FROM located
JOIN (SELECT grid_cell, decade, count(DISTINCT occurrenceID) AS effort_specimens FROM located GROUP BY ALL)
    USING (grid_cell, decade)
GROUP BY ALL
"""
