import gzip
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, length, when

from review_lakehouse.jobs.statements import run_sql
from review_lakehouse.schemas import (
    FILE_LINE,
    INT,
    LONG,
    SCORE,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from review_lakehouse.session import default_settings
from review_lakehouse.sources import catalog, delimited, storage
from review_lakehouse.sources.inference import read_tsv_inferred
from review_lakehouse.sources.tables import create_dataframe, write_json
from review_lakehouse.sources.topics import FolderTopic, list_records
from review_lakehouse.sources.versions import (
    BatchLog,
    VersionedTable,
    read_current,
    superseded_folders,
)
from tests.support import (
    assert_same_rows,
    at,
    get_data_file_mtimes,
    in_order,
    rows_of,
    write_export,
)

NUMBER_SCHEMA = build_schema(n=LONG)


def generate_fuzz_rows(alphabet: str) -> list[tuple]:
    """Generate rows of random strings from characters that are edge cases for delimited formats."""
    rng = random.Random(3)
    return [
        tuple(
            "".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in range(3)
        )
        for _ in range(600)
    ]


def test_tsv_files_and_line_tables_parse_identically(spark, path):
    lines = [
        '"open\tgame\t 7 ',
        "short",
        "a\tb\tc\textra",
        "",
        " \t ",
        "\tb\t",
        "player\tgame\tscore",
        "#x\t\\\t\0y",
    ]
    expected = [
        ('"open', "game", " 7 "),
        ("short", None, None),
        ("a", "b", "c"),
        (None, "b", None),
    ]
    expected += [("player", "game", "score"), ("#x", "\\", "\0y")]
    lines_df = create_dataframe(
        spark,
        [
            ("f", line_number, text)
            for line_number, text in enumerate(["header", *lines], 1)
        ],
        FILE_LINE,
    )
    assert rows_of(delimited.parse_tsv_lines(lines_df, SCORE)) == in_order(expected)
    assert rows_of(
        delimited.read_tsv(spark, write_export(path("in"), SCORE, lines), SCORE)
    ) == in_order(expected)


def test_read_tsv_does_not_truncate_long_fields(spark, path):
    folder = write_export(path("in"), SCORE, [f"a\t{'x' * 12_000_000}\tc"])
    assert rows_of(
        delimited.read_tsv(spark, folder).select(length("game"), "score")
    ) == [(12_000_000, "c")]


def test_tsv_round_trips_with_header_in_every_file(spark, path):
    rows = [(*row[:2], "x") for row in generate_fuzz_rows("a é\"'\\,#\0")]
    delimited.write_tsv(create_dataframe(spark, rows, SCORE), path("out"))
    assert rows_of(delimited.read_tsv(spark, path("out"))) == in_order(rows)
    contents = [
        gzip.decompress(Path(file).read_bytes())
        for file in get_data_file_mtimes(path("out"))
    ]
    assert len(contents) > 2 and all(
        text.startswith(b"player\tgame\tscore\n") for text in contents
    )


def test_write_tsv_rejects_values_containing_tabs(spark, path):
    with pytest.raises(Exception, match="cannot carry"):
        delimited.write_tsv(
            create_dataframe(spark, [("a\tb", "c", "d")], SCORE), path("out")
        )


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, path, header):
    rows = [
        *generate_fuzz_rows("a é\"'\\,#\t\r\n"),
        (None, None, None),
        ("player", "game", "score"),
    ]
    delimited.write_csv(
        create_dataframe(spark, rows, SCORE), path("out"), header=header
    )
    assert rows_of(delimited.read_csv(spark, path("out"), header=header)) == in_order(
        rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_delimiter_is_independent_of_file_extension(spark, tmp_path, line_end):
    file = tmp_path / "scores.tsv"
    file.write_bytes(f'player,score{line_end}"a, b",007{line_end}'.encode())
    assert rows_of(delimited.read_csv(spark, str(file))) == [("a, b", "007")]
    headerless_df = delimited.read_csv(
        spark, str(file), header=False, crlf=line_end == "\r\n"
    )
    assert headerless_df.columns == ["_c0", "_c1"] and rows_of(headerless_df) == [
        ("a, b", "007"),
        ("player", "score"),
    ]


def test_schema_is_inferred_from_all_files(spark, path):
    columns = {
        "int": ("-7", "+2147483647"),
        "bigint": ("7", "2147483648"),
        "double": ("7", "9223372036854775808"),
        "double.padded": ("7", " 7"),
        "double exponent": ("7.5", "1e3"),
        "string": ("7", "NaN"),
        "string date": ("2020-01-01", "2020-01-02"),
        "string flag": ("true", "false"),
        "string empty": ("", ""),
    }
    schema = build_schema(**dict.fromkeys(columns, TEXT))
    for i, values in enumerate(zip(*columns.values())):
        write_export(path("in"), schema, ["\t".join(values)], f"{i}.tsv.gz")
    inferred_df = read_tsv_inferred(spark, path("in"))
    assert inferred_df.columns == list(columns) and all(
        name.startswith(dtype) for name, dtype in inferred_df.dtypes
    )
    assert rows_of(inferred_df)[1][:5] == (2**31 - 1, 2**31, 2.0**63, 7.0, 1000.0)


def test_json_preserves_strings_and_microsecond_timestamps(spark, path):
    rows = [("0075", at(0.000_001)), ("", None), (None, None)]
    df = create_dataframe(spark, rows, build_schema(score=TEXT, stamp=TIMESTAMP))
    write_json(df.limit(1), path("out"))
    assert rows_of(write_json(df, path("out"))) == in_order(rows)
    lines = [
        line
        for file in get_data_file_mtimes(path("out"))
        for line in Path(file).read_text().splitlines()
    ]
    assert {json.loads(line).get("score") for line in lines} == {"0075", "", None}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_json(df, path("out"), mode="error")


def test_reregistering_external_table_preserves_old_files(spark, path):
    spark.range(3).toDF("n").write.parquet(path("old"))
    spark.range(5).toDF("n").write.parquet(path("it's new"))
    catalog.register_external_table(
        spark, "made_up.numbers", NUMBER_SCHEMA, path("old")
    )
    original_mtimes = get_data_file_mtimes(path("old"))
    assert (
        catalog.register_external_table(
            spark, "made_up.numbers", NUMBER_SCHEMA, path("it's new")
        ).count()
        == 5
    )
    assert get_data_file_mtimes(path("old")) == original_mtimes
    assert "n BIGINT" in catalog.table_definition(spark, "made_up.numbers")


@pytest.mark.parametrize("schema", [NUMBER_SCHEMA, build_schema(n=LONG, year=INT)])
def test_register_external_table_discovers_partitions(spark, path, schema):
    spark.range(2).selectExpr("id AS n", "2023 AS year").write.partitionBy(
        "year"
    ).parquet(path("t"))
    assert rows_of(
        catalog.register_external_table(spark, "by_year", schema, path("t"))
    ) == [(0, 2023), (1, 2023)]


def test_register_external_table_does_not_drop_managed_table(spark, path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(
            spark, "precious", NUMBER_SCHEMA, path("elsewhere")
        )
    assert spark.table("precious").count() == 3


def test_folder_topic_appends_at_increasing_offsets_and_partitions_by_key(spark, path):
    topic = FolderTopic(path("log"))
    for start in (0, 100):
        topic.publish(
            spark.range(start, start + 100),
            value=col("id"),
            key=when(col("id") % 2 == 0, "even"),
        )
    FolderTopic(path("log"), "other").publish(spark.range(5), value=col("id"))
    records = sorted(
        list_records(spark, topic).collect(), key=lambda record: record.msg_offset
    )
    assert [int(record.value_text) for record in records] == list(range(200))
    assert len({record.msg_partition for record in records if record.key_text}) == 1
    assert (
        len({record.msg_partition for record in records if record.key_text is None}) > 1
    )


def test_failed_commit_preserves_previous_version(spark, path):
    table = VersionedTable(spark, path("t"), NUMBER_SCHEMA)
    assert table.latest().count() == 0
    table.commit(spark.range(3).toDF("n"))
    with pytest.raises(Exception, match="lost executor"):
        table.commit(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('lost executor')) AS n"
            )
        )
    assert read_current(spark, path("t"), NUMBER_SCHEMA).count() == 3
    VersionedTable(spark, path("t"), NUMBER_SCHEMA).commit(spark.range(4).toDF("n"))
    assert read_current(spark, path("t"), NUMBER_SCHEMA).count() == 4


def test_commit_is_idempotent_and_rejects_out_of_order_versions(spark, path):
    table = VersionedTable(spark, path("t"), NUMBER_SCHEMA)
    for version, size in ((9, 1), (10, 2), (10, 7)):
        table.commit(spark.range(size).toDF("n"), version)
    reopened = VersionedTable(spark, path("t"), NUMBER_SCHEMA)
    assert (reopened.latest().count(), reopened.read().count()) == (2, 3)
    with pytest.raises(ValueError, match="cannot take version 0"):
        reopened.commit(spark.range(1).toDF("n"), 0)


def test_sql_and_catalog_read_latest_version_and_all_batches(spark, path):
    for table in (
        VersionedTable(spark, path("states"), NUMBER_SCHEMA),
        BatchLog(spark, path("log"), NUMBER_SCHEMA),
    ):
        for size in (1, 2):
            table.commit(spark.range(size).toDF("n"))
    for name, expected_count in (("states", 2), ("log", 3)):
        assert (
            run_sql(spark, "FROM stored", [f"stored={path(name)}"]).count()
            == expected_count
        )
        assert (
            catalog.register_external_table(
                spark, f"numbered_{name}", NUMBER_SCHEMA, path(name)
            ).count()
            == expected_count
        )


def test_run_expires_only_its_own_versions_and_lists_others_as_superseded(spark, path):
    spark.range(1).toDF("n").write.parquet(path("t/version=0"))
    table = VersionedTable(spark, path("t"), NUMBER_SCHEMA)
    for size in (2, 3, 4):
        table.commit(spark.range(size).toDF("n"))
    table.expire(keep=2)
    assert (
        table.versions
        == VersionedTable(spark, path("t"), NUMBER_SCHEMA).versions
        == [0, 2, 3]
    )
    assert superseded_folders(spark, path("t"), keep=2) == (
        storage.qualify_path(spark, path("t/version=0")),
    )


def test_materialize_deletes_replaced_intermediate_but_preserves_source(spark, path):
    spark.range(3).write.parquet(path("given"))
    source_df = spark.read.parquet(path("given"))
    first_df = storage.materialize(source_df, "step", replacing=source_df)
    second_df = storage.materialize(first_df, "step", replacing=first_df)
    assert [
        storage.exists(spark, df.inputFiles()[0])
        for df in (source_df, first_df, second_df)
    ] == [True, False, True]


def test_delta_table_cannot_be_registered_as_parquet(spark, path):
    storage.make_folder(spark, path("gold/_delta_log"))
    with pytest.raises(ValueError, match="holds a Delta table"):
        catalog.declare_gold(spark, path("gold"), "parquet")


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = storage.materialize(spark.range(5), "numbers")
    assert_same_rows(materialized_df, spark.range(5))
    assert storage.qualify_path(spark, materialized_df.inputFiles()[0]).startswith(
        storage.qualify_path(spark, checkpoint_dir)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_default_settings_preserve_session_overrides_and_reset_on_exit(spark):
    with default_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "99",
            "spark.sql.files.maxRecordsPerFile": "5",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
