import codecs
import csv

import pytest

from tests.support import to_multiset, collect_ordered, table
from vitrine.columns import ROW_ORDER
from vitrine.jobs.loading import convert_sheet_exports
from vitrine.sinks.delimited import read_delimited_output, write_delimited
from vitrine.sources.delimited import read_delimited

# In UTF-16, the first two strings contain the line feed byte (0x0A) as part of other characters.
UNICODE_TEXTS = ["ਊĀ", "ĀਊĊ", "🌿\N{BOM}", "\N{REPLACEMENT CHARACTER}", 'a\r\n"b"']
TEXTS = {
    "cp1252": ["€ å", "Š;\n"],
    "shift_jis": ["標本 ソ", "a"],
    "utf-16": UNICODE_TEXTS,
    "utf-16-le": UNICODE_TEXTS,
}


@pytest.mark.parametrize("encoding", TEXTS)
def test_text_round_trips_through_part_files_single_file_and_csv_reader(
    spark, tmp_path, encoding
):
    df = table(spark, "text string", TEXTS[encoding]).repartition(2)
    output_dir = write_delimited(df, str(tmp_path / "parts"), ";", encoding)
    assert to_multiset(
        read_delimited_output(
            spark, output_dir, df.drop(ROW_ORDER).schema, ";", encoding
        )
    ) == to_multiset(df)

    output_file = write_delimited(
        df, str(tmp_path / "one.csv"), ";", encoding, single_file=True
    )
    assert (
        collect_ordered(read_delimited(spark, output_file, ";", encoding))
        == TEXTS[encoding]
    )
    with open(output_file, encoding=encoding, newline="") as f:
        assert [cell for [cell] in csv.reader(f, delimiter=";")] == [
            "text",
            *TEXTS[encoding],
        ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


# These files are deliberately malformed.
@pytest.mark.parametrize(
    ("encoding", "content"),
    [
        ("cp1252", b"a\n\x81\n"),
        ("utf-16", "a\nb\n".encode("utf-16")[:-1]),
        ("utf-16", "a\n\ud800b\n".encode("utf-16", "surrogatepass")),
        ("utf-16", "a\nno mark\n".encode("utf-16-le")),
    ],
)
def test_read_fails_on_undecodable_bytes(spark, tmp_path, encoding, content):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(ValueError, match=f"bad.csv is not valid {encoding.upper()}"):
        read_delimited(spark, str(tmp_path / "bad.csv"), encoding=encoding)


def test_write_fails_without_output_on_unknown_encoding_or_unencodable_character(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    with pytest.raises(ValueError, match="Unknown encoding"):
        write_delimited(table(spark, "a string", ["x"]), path, encoding="klingon")
    with pytest.raises(ValueError, match="Cannot write as cp1252"):
        write_delimited(table(spark, "`Ω` string", ["x"]), path, encoding="cp1252")
    with pytest.raises(Exception, match=r"Cannot write as cp1252: U\+0085"):
        write_delimited(
            table(spark, "a string", ["?", "Ω\x85"]), path, encoding="cp1252"
        )
    assert not list(tmp_path.iterdir())


def test_conversion_reads_both_byte_orders_and_quarantines_unencodable_records(
    spark, tmp_path
):
    header = "row_id\tcollector\tlocality\tlabel_comments\r\n"
    (tmp_path / "a.tsv").write_bytes(
        codecs.BOM_UTF16_LE + f'{header}1\tNA\t"€\r\n?"\t\r\n'.encode("utf-16-le")
    )
    (tmp_path / "b.tsv").write_bytes(
        codecs.BOM_UTF16_BE + f"{header}2\t🌿\tŁ\t \r\n3\t🌿\r\n".encode("utf-16-be")
    )
    assert to_multiset(
        convert_sheet_exports(spark, f"{tmp_path}/*.tsv", str(tmp_path))
    ) == [
        ("cp1252", 1, "written", None, "NA", "€\r\n?", ""),
        ("cp1252", 2, "unwritable", ord("Ł"), None, None, None),
        ("cp1252", 3, "unwritable", ord("🌿"), None, None, None),
        ("utf-8", 1, "written", None, "NA", "€\r\n?", ""),
        ("utf-8", 2, "written", None, "🌿", "Ł", " "),
        ("utf-8", 3, "written", None, "🌿", "", ""),
    ]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/cp1252/set_aside"))[0] == (
        2,
        "🌿",
        "Ł",
        " ",
        ord("Ł"),
    )
