"""Helpers for running the example spec against synthetic export files."""

import copy
from pathlib import Path

from vitrine import __main__

EXAMPLE = Path(__file__).parents[1] / "examples" / "beetles.yml"
# Synthetic export files for the example spec.
EXPORT_FILES = {
    "drawers_1.csv": "Pin no.;Species code;Place;Stage;Yr;Mo;Dy;Pinned\n007; c1 ;Öland  S;adlt;1998;3;;2\n;c1;lost\n",
    "drawers_2.csv": "Pinned;Pin no.;Species code;Yr\n1;007;c2;2001\n;8;c9;None\n",
    "species.csv": "Code,Name\nc1,Carabus fictus\n",
    "pictures.csv": "Pin,File\n007,a.jpg\n9,orphan.jpg\n8,\n",
}
EXPECTED_OUTPUT = (
    "occurrenceID,basisOfRecord,scientificName,eventDate,locality,lifeStage,individualCount\n"
    "EXM:Beetles:007,PreservedSpecimen,Carabus fictus,1998-03,Öland S,adult,2\n"
    "EXM:Beetles:8,PreservedSpecimen,,,,,\n"
)


def create_spec_with_exports(tmp_path):
    (tmp_path / "exports").mkdir()
    for name, text in EXPORT_FILES.items():
        (tmp_path / "exports" / name).write_text(text, encoding="latin1")
    spec_path = tmp_path / "beetles.yml"
    spec_path.write_text(
        EXAMPLE.read_text().replace("exports/", f"{tmp_path}/exports/")
    )
    return __main__.load_spec(str(spec_path))


def copy_spec_with_name(spec, name):
    spec_copy = copy.deepcopy(spec) | {"dataset": name}
    spec_copy["occurrence"]["load"] |= {
        "targetFilePath": "2.csv",
        "tablePath": "tables/2",
        "dwcaPath": "2.zip",
    }
    return spec_copy
