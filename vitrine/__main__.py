"""Publish dataset specs from the command line: `python -m vitrine spec.yml ...`."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

import yaml

from vitrine import Credentials, build_session, publish
from vitrine.sources.tables import make_table_loader


def load_spec(path: str) -> dict:
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text) if path.endswith(".json") else yaml.safe_load(text)
    return {"dataset": Path(path).stem} | spec


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="vitrine",
        description="Publish datasets from their specs.",
        epilog="Database credentials are read from the variables DB_USER and DB_PASSWORD.",
    )
    parser.add_argument("specs", nargs="+", help="YAML or JSON dataset specs")
    parser.add_argument(
        "--tables", help="folder of the Parquet tables that the specs name"
    )
    parser.add_argument(
        "--output", default="", help="folder in which relative target paths lie"
    )
    parser.add_argument(
        "--progress", help="folder that records finished datasets, for restarts"
    )
    parser.add_argument(
        "--media-only", action="store_true", help="write only the media targets"
    )
    args = parser.parse_args(argv)

    specs = [load_spec(path) for path in args.specs]
    db_credentials = os.environ.get("DB_USER"), os.environ.get("DB_PASSWORD")
    spark = build_session()
    publications = publish(
        spark,
        specs,
        tables=args.tables and make_table_loader(spark, args.tables),
        output_root=args.output,
        credentials=Credentials(*db_credentials) if all(db_credentials) else None,
        progress_folder=args.progress,
        media_only=args.media_only,
    )
    for publication in publications:
        print(json.dumps(asdict(publication)))


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    main()
