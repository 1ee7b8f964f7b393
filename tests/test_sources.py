"""Files, CSV, the relational database and versioned tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.rows import article, store, values
from trastienda.operators.frames import create_local_dataframe
from trastienda.sources import queries, schemas
from trastienda.sources.csv_files import CsvExtracts
from trastienda.sources.files import Folder
from trastienda.sources.landing import land_sales, read_lines
from trastienda.sources.tables import Layer, MissingTablesError


def test_only_first_exclusive_write_succeeds(spark, tmp_path):
    folder = Folder(spark, tmp_path.as_uri())
    folder.write_record("locks/a.json", {"by": "ñu"}, exclusive=True)
    with pytest.raises(FileExistsError):
        folder.write_record("locks/a.json", {"by": "other"}, exclusive=True)
    assert folder.read_record("locks/a.json") == {"by": "ñu"}
    assert folder.glob("locks/*.json") == ["locks/a.json"]


def test_last_number_returns_highest_file_number(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for num_files in range(20):
        assert folder.last_number("{}.json") == num_files
        (tmp_path / f"{num_files + 1}.json").touch()


def test_table_is_treated_as_missing_after_failed_write(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), {"numbers": "id bigint"})
    layer.write("numbers", spark.range(5))
    assert layer.row_counts() == {"numbers": 5}
    with pytest.raises(Exception, match="disk full"):
        layer.write(
            "numbers", spark.range(5).filter(F.raise_error("disk full").isNull())
        )
    with pytest.raises(MissingTablesError):
        layer.read("numbers")


def test_csv_round_trip_preserves_edge_case_strings(spark, data):
    # Synthetic descriptions that CSV readers often parse incorrectly.
    texts = [" a ", "\\", 'a\\"b', '""', "a,b", "\n", "\r", "a\r\nb", "null"]
    texts += ["\ufeffx", "é" * 50_000]
    data_dir = data(
        mstr_articulos=[article(n, desc_art=t, fec_alta=t) for n, t in enumerate(texts)]
    )
    reloaded = queries.csv_export_reload(spark, data_dir)
    assert values(reloaded, "desc_art") == values(reloaded, "fec_alta") == texts


@pytest.mark.parametrize("single_line", [[], ["mstr_proveedores"]])
def test_reads_extract_from_external_system(spark, tmp_path, single_line):
    header = ",".join(schemas.column_names(schemas.SOURCE["mstr_proveedores"]))
    (tmp_path / "MSTR_PROVEEDORES.csv").write_bytes(
        f'{header}\r\n7,"A, ""B""",,3,4,1\r\n'.encode()
    )
    df = CsvExtracts(spark, str(tmp_path), single_line).read("mstr_proveedores")
    assert_same_rows(df.collect(), [(7, 'A, "B"', None, "3", "4", "1")])


@pytest.mark.parametrize(
    ("name", "is_split"), [('"A, ""B"""', True), ('"A\nB"', False)]
)
def test_csv_file_is_split_unless_it_has_multiline_values(
    spark, tmp_path, settings, name, is_split
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    header = ",".join(schemas.column_names(schemas.SOURCE["mstr_proveedores"]))
    lines = [header, *(f"{n},{name},,3,4,1" for n in range(200))]
    (tmp_path / "MSTR_PROVEEDORES.csv").write_text("\n".join(lines))
    df = CsvExtracts(spark, str(tmp_path)).read("mstr_proveedores")
    assert values(df, "razon_social") == [name[1:-1].replace('""', '"')] * 200
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


def test_rejects_extract_with_mismatched_header(spark, tmp_path):
    (tmp_path / "MSTR_PROVEEDORES.csv").write_text("a,b,c,d,e,f\n1,2,3,4,5,6\n")
    with pytest.raises(Exception, match="header"):
        CsvExtracts(spark, str(tmp_path)).read("mstr_proveedores").collect()


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    for name, num_lines in {"a.csv": 900, "b.csv": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{n}\r\n" for n in range(1, num_lines + 1))
        )
    lines = values(read_lines(spark, str(tmp_path)), "line_no", "raw_line")
    assert lines == [(n, str(n)) for n in [*range(1, 901), 1, 2, 3]]


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    # Synthetic lines: an unclosed quote, a valid line and a non-integer ID.
    texts = [
        '1,2,3,4,"d,h,1,1,0,p,c',
        '2,"7.0",3,4,d,h,1,"1,5",0, p ,""',
        "3,x,3,4,d,h,1,1,0,p,c",
    ]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts, 1)]
    land_sales(
        create_local_dataframe(spark, lines, schemas.FEEDS["landing_ventas"]),
        str(tmp_path),
    )
    accepted, quarantined = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("accepted", "quarantine")
    )
    valid_row = ("a.csv", 2, 2, 7, 3, 4, "d", "h", "1", "1,5", "0", " p ", None)
    assert_same_rows(accepted.collect(), [valid_row])
    assert_same_rows(
        quarantined.collect(), [(*lines[0], "bad_shape"), (*lines[2], "bad_id")]
    )
