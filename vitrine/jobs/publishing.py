"""Publish the museum's datasets. Each job returns its output, read back from storage."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.datasets import COLLECTIONS, cryptogams, fossils, herbarium, zoology
from vitrine.datasets.accessions import ACCESSIONS
from vitrine.operators.audit import count_pattern_violations
from vitrine.operators.ordering import keep_first, source_position
from vitrine.operators.projection import union_tables, union_with_source, text_schema
from vitrine.parallel import run_concurrently
from vitrine.plans.dataset import DatasetPlan
from vitrine.plans.lineage import trace_rows
from vitrine.plans.publish import DatasetError, Publication, publish
from vitrine.plans.spec import CORE, MEDIA, DatasetSpec
from vitrine.sinks.delimited import read_delimited_output
from vitrine.sinks.parquet_table import AppendTable
from vitrine.sinks.replacing import MANIFEST
from vitrine.sinks.transaction import (
    REPLACED,
    WRITTEN,
    Listener,
    log_event,
    replace_parquet,
)
from vitrine.sources.archive import read_archive
from vitrine.sources.tables import make_table_loader
from vitrine.storage import (
    HadoopFileSystem,
    ScratchSpace,
    fingerprint,
    materialize,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# Darwin Core terms included in the museum-wide index.
INDEX_TERMS = """
    occurrenceID basisOfRecord scientificName family genus typeStatus recordedBy eventDate country locality
""".split()

# Formats that data portals expect for searchable terms.
_ISO_DATE_PATTERN = r"\d{4}(?:-(?:0[1-9]|1[0-2])(?:-(?:0[1-9]|[12]\d|3[01]))?)?"
TERM_PATTERNS = {
    "occurrenceID": r"[^ :]+:[^ :]+:[^ ]+",
    "basisOfRecord": "(?:Preserved|Fossil|Living)Specimen|MaterialSample|(?:Human|Machine)Observation",
    "scientificName": r"\p{Lu}\p{Ll}+(?: [\p{L}.-]+)*",
    "individualCount": r"\d+",
    "eventDate": _ISO_DATE_PATTERN,
    "dateIdentified": _ISO_DATE_PATTERN,
    "modified": _ISO_DATE_PATTERN
    + r"(?:T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?",
}


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    specs: Sequence[dict],
    **options,
) -> list[Publication]:
    root = resolve_output_folder(spark, output_dir, "datasets")
    return publish(
        spark,
        specs,
        tables=make_table_loader(spark, data_dir),
        output_root=root,
        **options,
    )


def _run_all(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[Publication]:
    root = resolve_output_folder(spark, output_dir, "datasets")
    return _run(
        spark,
        data_dir,
        root,
        COLLECTIONS,
        progress_folder=f"{root}/_progress/{fingerprint(spark, data_dir)}",
    )


def _with_settings(spec: dict, section: str, **settings: object) -> dict:
    """Return a copy of `spec` with `settings` merged into `section` of both the core and media outputs."""
    return spec | {
        name: spec[name] | {section: spec[name][section] | settings}
        for name in (CORE, MEDIA)
    }


def _build_archive_only_spec(spec: dict, **settings: object) -> dict:
    return _with_settings(
        spec, "load", write_to_file=False, write_to_table=False, **settings
    )


def _read_published_targets(
    spark: SparkSession, publication: Publication
) -> dict[str, DataFrame]:
    target_names = {"Occurrence": "archive_core", "Multimedia": "archive_media"}
    archive_dfs = {
        target_names[row_type]: df
        for row_type, df in read_archive(spark, publication.archive.location).items()
    }
    return {
        f"{name}_file": _read_text_output(spark, publication, name)
        for name in (CORE, MEDIA)
    } | archive_dfs


def _read_text_output(
    spark: SparkSession, publication: Publication, output_name: str
) -> DataFrame:
    output = publication.outputs[output_name]
    return read_delimited_output(spark, output.text, text_schema(output.columns), "\t")


def _publish_occurrences(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: dict
) -> DataFrame:
    [publication] = _run(spark, data_dir, output_dir, [spec])
    return _read_text_output(spark, publication, CORE)


def _publish_media(
    spark: SparkSession, data_dir: str, output_dir: str | None, specs: Sequence[dict]
) -> DataFrame:
    publications = _run(spark, data_dir, output_dir, specs, media_only=True)
    return union_with_source(
        {
            publication.dataset: _read_text_output(spark, publication, MEDIA)
            for publication in publications
        },
        "dataset",
    )


def publish_algae(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the algae, looking up scientific names in the catalogue and the name list."""
    return _publish_occurrences(spark, data_dir, output_dir, cryptogams.ALGAE)


def publish_fungi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fungi, looking up scientific names in the catalogue and the name list."""
    return _publish_occurrences(spark, data_dir, output_dir, cryptogams.FUNGI)


def publish_mosses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mosses, looking up scientific names in the catalogue and the name list."""
    return _publish_occurrences(spark, data_dir, output_dir, cryptogams.MOSSES)


def publish_vascular_plants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the herbarium records, excluding pollen, with verbatim coordinates and checklist names."""
    return _publish_occurrences(spark, data_dir, output_dir, herbarium.VASCULAR_PLANTS)


def publish_pollen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the herbarium's pollen slides as a separate dataset."""
    return _publish_occurrences(spark, data_dir, output_dir, herbarium.POLLEN)


def publish_plant_fossils(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated plant fossils, moving continents and oceans out of the country column."""
    return _publish_occurrences(spark, data_dir, output_dir, fossils.PLANT_FOSSILS)


def publish_animal_fossils(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per animal fossil, merging its continuation rows."""
    return _publish_occurrences(spark, data_dir, output_dir, fossils.ANIMAL_FOSSILS)


def publish_fish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fish, clearing placeholder locations and zero-valued months and days."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.FISH)


def publish_herptiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the amphibians and reptiles, normalizing whitespace as the last step."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.HERPTILES)


def publish_invertebrates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main invertebrate collection."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.INVERTEBRATES)


def publish_invertebrate_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invertebrate type specimens, with cataloguing timestamps in UTC."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.INVERTEBRATE_TYPES)


def publish_birds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated bird records with normalized life stages and corrected entry timestamps."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.BIRDS)


def publish_mammals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated mammal records with normalized life stages."""
    return _publish_occurrences(spark, data_dir, output_dir, zoology.MAMMALS)


def publish_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the accession register directly from its source files, keeping the first record per number."""
    return _publish_occurrences(spark, data_dir, output_dir, ACCESSIONS)


def publish_cryptogam_media(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the shared image export split into algae, fungi and mosses, excluding thumbnails and orphans."""
    return _publish_media(spark, data_dir, output_dir, cryptogams.DATASETS)


def publish_herbarium_media(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated herbarium image files, each under the dataset that contains its sheet."""
    return _publish_media(spark, data_dir, output_dir, herbarium.DATASETS)


def publish_zoology_media(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish images for the published specimens in four zoology collections."""
    return _publish_media(spark, data_dir, output_dir, zoology.DATASETS_WITH_IMAGES)


def publish_fossil_media(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one media row per image listed in an animal fossil record."""
    return _publish_media(spark, data_dir, output_dir, [fossils.ANIMAL_FOSSILS]).drop(
        "dataset"
    )


def publish_all_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all thirteen collections and return the row counts for each.

    A rerun with the same `output_dir` skips the datasets that already completed,
    unless the raw tables have changed since.
    """
    summary_rows = [
        {
            "dataset": publication.dataset,
            "occurrence_rows": publication.outputs[CORE].rows,
            "distinct_ids": publication.archive.core_rows,
            "media_rows": publication.outputs[MEDIA].rows,
            "archived_media": publication.archive.media_rows,
        }
        for publication in _run_all(spark, data_dir, output_dir)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(summary_rows))


def publication_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all thirteen collections and report input and output row counts for each step of that run.

    The report has one row for each output's source read, and one for every step, join and target that can change
    its row count. After a restart, completed datasets report the counts recorded when they were written.
    """
    report_rows = [
        (publication.dataset, name, step_no, *astuple(step))
        for publication in _run_all(spark, data_dir, output_dir)
        for name, output in publication.outputs.items()
        for step_no, step in enumerate(output.steps, 1)
    ]
    report_cols = [
        "dataset",
        "output_name",
        "step_no",
        "step_name",
        "rows_in",
        "rows_out",
    ]
    report_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*report_rows))), report_cols)
    )
    return report_df.withColumn("step_no", F.col("step_no").cast("int"))


def publish_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise both failure recovery paths by publishing the fish under three successive institution codes.

    `OLD` succeeds. `BAD` fails on its last write, and all targets are read as `after_failure`. The run with the real
    code is interrupted with half of the targets replaced and then restarted, and they are read as `after_restart`.
    Returns the record count per `checkpoint`, `target` and ID.
    """
    root = resolve_output_folder(spark, output_dir, "datasets")
    num_targets = len(DatasetSpec.parse(zoology.FISH).paths())
    progress_dir = ScratchSpace(spark, "progress").path

    def try_publish(
        institution_code: str, listener: Listener = log_event
    ) -> Publication | None:
        spec = _with_settings(
            zoology.FISH, "defaults", institutionCode=institution_code
        )
        try:
            return _run(
                spark,
                data_dir,
                root,
                [spec],
                progress_folder=progress_dir,
                listener=listener,
            )[0]
        except DatasetError as error:
            if not isinstance(error.__cause__, InterruptedError):
                raise
            log.info("%s", error)
            return None

    def snapshot_record_counts(publication: Publication) -> DataFrame:
        target_dfs = _read_published_targets(spark, publication)
        target_dfs["occurrence_table"] = AppendTable(
            spark, f"{root}/{zoology.FISH[CORE]['load']['tablePath']}"
        ).read()
        ids_df = union_with_source(
            {name: df.select("occurrenceID") for name, df in target_dfs.items()},
            "target",
        )
        return materialize(
            ids_df.groupBy("target", "occurrenceID").agg(
                F.count("*").alias("n_records")
            ),
            "held",
        )

    baseline = try_publish("OLD")
    try_publish("BAD", _fail_on_event(WRITTEN, num_targets))
    after_failure_df = snapshot_record_counts(baseline)
    try_publish("MUS", _fail_on_event(REPLACED, num_targets // 2))
    return union_with_source(
        {
            "after_failure": after_failure_df,
            "after_restart": snapshot_record_counts(try_publish("MUS")),
        },
        "checkpoint",
    )


def _fail_on_event(trigger_event: str, fail_at_count: int) -> Listener:
    event_counter = count(1)

    def on_event(event: str, target: str) -> None:
        if event == trigger_event and next(event_counter) == fail_at_count:
            raise InterruptedError(
                f"Stopped on purpose as {target} was {trigger_event}"
            )

    return on_event


def publish_without_media(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fish with their image export missing, and summarize both outputs."""
    root = resolve_output_folder(spark, output_dir, "datasets")
    missing_source = {
        "extract": {"srcFilePath": f"{root}/incoming/fish_images.csv", "delimiter": ";"}
    }
    [publication] = _run(
        spark,
        data_dir,
        root,
        [zoology.FISH | {MEDIA: zoology.FISH[MEDIA] | missing_source}],
    )
    archived_row_types = {
        row_type.lower()
        for row_type in read_archive(spark, publication.archive.location)
    }
    return union_tables(
        _read_text_output(spark, publication, name).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.lit(",".join(output.columns)).alias("header_fields"),
            F.lit(name in archived_row_types).alias("in_archive"),
        )
        for name, output in publication.outputs.items()
    )


def export_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the invertebrates' archive, and read its records back using its descriptor."""
    [publication] = _run(
        spark, data_dir, output_dir, [_build_archive_only_spec(zoology.INVERTEBRATES)]
    )
    records_df = union_with_source(
        read_archive(spark, publication.archive.location), "row_type"
    )
    output_cols = [
        "row_type",
        "occurrenceID",
        "scientificName",
        "eventDate",
        "locality",
        "identifier",
    ]
    return records_df.to(text_schema(output_cols))


def export_archive_volumes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, volumes: int = 8
) -> DataFrame:
    """Archive the vascular plants both as one ZIP file and as volumes, and read each ZIP file back independently.

    Volumes suit portals and storage with file size limits: each is a self-contained archive that includes all
    media for its occurrences. Returns every record of each `archive_form` with its `volume_no`;
    `identifier` is empty for occurrence rows.
    """
    base_spec = herbarium.VASCULAR_PLANTS
    volumes_spec = _build_archive_only_spec(
        base_spec, dwca_volumes=volumes, dwcaPath=f"{base_spec['dataset']}/volumes"
    )
    publications = zip(
        ["single", "volumes"],
        _run(
            spark,
            data_dir,
            output_dir,
            [_build_archive_only_spec(base_spec), volumes_spec],
        ),
    )
    output_cols = ["row_type", "occurrenceID", "identifier", "eventDate", "locality"]
    archive_dfs = {
        form: union_with_source(
            read_archive(spark, publication.archive.location), "row_type"
        )
        for form, publication in publications
    }
    records_df = union_with_source(archive_dfs, "archive_form").to(
        text_schema(["archive_form", "volume", *output_cols])
    )
    volume_no = F.coalesce(
        F.regexp_substr("volume", F.lit(r"\d+")).cast("int"), F.lit(1)
    )
    return records_df.select(
        "archive_form", volume_no.alias("volume_no"), *output_cols
    ).fillna("", "identifier")


def occurrence_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs: Sequence[dict] = COLLECTIONS,
) -> DataFrame:
    """Union the published datasets into one table, aligning columns by term.

    Each dataset has its own folder in the index, so passing a subset of `specs` overwrites only those datasets.
    """
    root = resolve_output_folder(spark, output_dir, "index")
    load_table = make_table_loader(spark, data_dir)
    schema = text_schema(["dataset", *INDEX_TERMS])

    def refresh_dataset(spec: DatasetSpec) -> None:
        occurrences_df = (
            DatasetPlan(spark, spec, load_table)
            .occurrences()
            .withColumn("dataset", F.lit(spec.name))
        )
        replace_parquet(occurrences_df.to(schema), f"{root}/{spec.name}")

    run_concurrently(
        spark, [partial(refresh_dataset, DatasetSpec.parse(spec)) for spec in specs]
    )
    fs = HadoopFileSystem(spark)
    dataset_dirs = [
        f"{root}/{name}"
        for name in fs.names(root)
        if fs.exists(f"{root}/{name}/{MANIFEST}")
    ]
    return spark.read.schema(schema).parquet(*dataset_dirs)


def trace_source_rows(
    spark: SparkSession, data_dir: str, specs: Sequence[dict] = COLLECTIONS
) -> DataFrame:
    """Return the lineage of every raw specimen row: its target `dataset` and ID, or the reason it was excluded.

    The `outcome` is `no_dataset`, `no_number`, `repeat` (duplicate of a retained row's ID), `folded` (merged
    fossil continuation row) or `published`. `kept_row_id` identifies the published row that represents it, and
    `output_rows` counts the occurrences produced by a published row, since lookup joins can fan out.
    """
    load_table = make_table_loader(spark, data_dir)

    def trace_dataset(spec: dict) -> DataFrame:
        traced_df = trace_rows(
            DatasetPlan(spark, DatasetSpec.parse(spec), load_table), "row_id"
        )
        source_cols = {
            "dataset": F.lit(spec["dataset"]),
            "source_table": F.lit(spec[CORE]["extract"]["table"]),
        }
        return traced_df.withColumns(source_cols)

    lineage_df = union_tables(
        run_concurrently(spark, [partial(trace_dataset, spec) for spec in specs])
    )
    source_dfs = {
        name: load_table(name).select("row_id")
        for name in (spec[CORE]["extract"]["table"] for spec in specs)
    }
    # The collection specs filter only on catalogue number, so 'dropped' always means 'no_number'.
    return (
        union_with_source(source_dfs, "source_table")
        .join(lineage_df, ["source_table", "row_id"], "left")
        .selectExpr(
            "source_table",
            "row_id",
            "dataset",
            "IF(outcome = 'dropped', 'no_number', coalesce(outcome, 'no_dataset')) AS outcome",
            "occurrenceID",
            "kept AS kept_row_id",
            "coalesce(output_rows, 0) AS output_rows",
        )
    )


def publish_successive_exports(
    spark: SparkSession,
    data_dir: str,
    exports: Sequence[Sequence[str]],
    output_dir: str | None = None,
) -> tuple[DataFrame, dict[int, DatasetError]]:
    """Publish a sequence of vascular plant exports, each a list of files, to the same targets.

    The text files and archive reflect the latest valid export, while the keyed table retains every ID ever
    loaded. A corrupt export is logged and leaves the targets unchanged. Returns the final records in each
    `target`, and the error for each failed export, keyed by its index in `exports`.
    """
    root = resolve_output_folder(spark, output_dir, "datasets")
    spec = herbarium.VASCULAR_PLANTS
    load_config = spec[CORE]["load"] | {"write_to_table": True}
    publication, failures = None, {}
    for index, paths in enumerate(exports):
        core_spec = spec[CORE] | {
            "extract": herbarium.SHEET_READ_OPTIONS | {"srcFilePath": paths},
            "load": load_config,
        }
        try:
            [publication] = _run(spark, data_dir, root, [spec | {CORE: core_spec}])
        except DatasetError as error:
            log.warning(
                "Export %d was not published: %s",
                index,
                str(error).strip().splitlines()[-1],
            )
            failures[index] = error
    if not publication:
        raise ValueError(
            f"None of the {len(exports)} exports could be published"
        ) from failures.get(0)

    target_dfs = _read_published_targets(spark, publication) | {
        "table": AppendTable(spark, f"{root}/{load_config['tablePath']}").read()
    }
    output_schema = text_schema(
        ["target", "occurrenceID", "modified", "locality", "identifier"]
    )
    return union_with_source(target_dfs, "target").to(output_schema), failures


def published_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that a data portal would treat as blank or malformed, per dataset and key term.

    No output is written, so this can be used to validate a new export before publishing it.
    """
    load_table = make_table_loader(spark, data_dir)

    def audit_dataset(spec: dict) -> tuple[str, DataFrame]:
        occurrences_df = DatasetPlan(
            spark, DatasetSpec.parse(spec), load_table
        ).occurrences()
        return spec["dataset"], materialize(
            count_pattern_violations(occurrences_df, TERM_PATTERNS), "misfits"
        )

    return union_with_source(
        dict(
            run_concurrently(
                spark, [partial(audit_dataset, spec) for spec in COLLECTIONS]
            )
        ),
        "dataset",
    )


def publishable_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per publishable alga, fungus and moss specimen, with its date, name and image count."""
    load_table = make_table_loader(spark, data_dir)
    key_cols = ["dataset", "occurrenceID"]
    # The three specs differ only in constants, so a single pass with a per-row collection code covers them all.
    collection_codes = {
        spec["dataset"]: spec[CORE]["defaults"]["collectionCode"]
        for spec in cryptogams.DATASETS
    }
    collection_code = F.coalesce(
        *(
            F.when(F.col("source_file") == dataset, code)
            for dataset, code in collection_codes.items()
        )
    )
    specimens_df = load_table("cryptogam_specimens").filter(
        F.col("source_file").isin(*collection_codes)
    )
    specimens_df = specimens_df.withColumn("collectionCode", collection_code)
    core_spec = cryptogams.ALGAE[CORE]
    shared_defaults = {
        name: value
        for name, value in core_spec["defaults"].items()
        if name != "collectionCode"
    }
    spec = cryptogams.ALGAE | {
        CORE: core_spec
        | {"extract": {"table": "specimens"}, "defaults": shared_defaults}
    }
    plan = DatasetPlan(
        spark,
        DatasetSpec.parse(spec),
        lambda name: specimens_df if name == "specimens" else load_table(name),
    )
    records_df = plan.records.withColumnRenamed("source_file", "dataset")
    # If the lookups matched several names to the first row, keep the non-empty name that sorts first.
    scientific_name = F.col("scientificName")
    deduplicated_df = keep_first(
        records_df,
        key_cols,
        [source_position(records_df), scientific_name == "", scientific_name],
    )

    # The datasets share their images, and the IDs differ only in their codes, so count once per catalogue number.
    catalog_number = F.split("occurrenceID", ":", 3)[2].alias("number")
    image_counts_df = plan.all_media.groupBy(catalog_number).agg(
        F.count_distinct("identifier").alias("n_images")
    )
    return (
        deduplicated_df.select("*", catalog_number)
        .join(image_counts_df, "number", "left")
        .select(
            *key_cols,
            "eventDate",
            "scientificName",
            F.coalesce("n_images", F.lit(0)).alias("n_images"),
        )
    )
