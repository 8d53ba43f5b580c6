from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from maltmatch.filesystem import HadoopPath
from maltmatch.sources import tables
from maltmatch.sources.exports import write_name_list, write_scored_list
from maltmatch.sources.tables import Table
from maltmatch.workspace import (
    SKEW_JOIN_CONF,
    materialize,
    release_tables,
    scratch_scope,
    get_shared_dir,
)
from tests.helpers import assert_same_rows, override_spark_conf


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path))


def rows(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(id, name)")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_previous_snapshot_and_unrelated_files(
    spark, table, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    snapshot_df = table.replace(rows(spark, "(1, 'a')"))
    assert_same_rows(
        table.replace(snapshot_df.selectExpr("id + 1 AS id", "name")), [(2, "a")]
    )
    assert_same_rows(snapshot_df, [(1, "a")])
    assert (tmp_path / "notes.txt").read_text() == "mine"
    [unused_dir] = table.unused_folders()
    assert all(Path(unused_dir).name in file for file in snapshot_df.inputFiles())


def test_upserts_apply_in_order_and_survive_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.upsert(rows(spark, "(1, 'a'), (2, 'a'), (3, 'a')"), ["id"])
    table.upsert(
        rows(spark, "(2, 'b'), (4, 'b')"), ["id"], deleted=rows(spark, "(3, '')")
    )
    table.upsert(
        rows(spark, "(2, 'c'), (3, 'c')"), ["id"], deleted=rows(spark, "(4, '')")
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (3, "c")])
    table.upsert(rows(spark, "(5, 'd')"), ["id"], progress=9)
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (3, "c"), (5, "d")])
    assert table.progress() == 9 and len(table.unused_folders()) == 4


def test_replayed_write_is_skipped(spark, table):
    for progress, values in [(0, "(1, 'a')"), (1, "(2, 'b')"), (1, "(2, 'b')")]:
        table.append(rows(spark, values), progress)
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert_same_rows(table.read(before=1), [(1, "a")])


def test_append_manifest_lists_only_its_own_directory(spark, table, tmp_path):
    for row_id in range(5):
        table.append(rows(spark, f"({row_id}, 'a')"))
    assert all(
        file.read_text().count("rows-") == 1 for file in tmp_path.glob("*/*.json")
    )
    table.upsert(rows(spark, "(0, 'b')"), ["id"])
    expected = [(0, "b"), *[(row_id, "a") for row_id in range(1, 5)]]
    assert_same_rows(table.read(), expected)
    assert not table.unused_folders()
    table.compact()
    assert_same_rows(table.read(), expected)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, "(1, 'a')"))
    failing_df = spark.range(8).selectExpr(
        "int(id)", "IF(id < 7, 'b', raise_error('stop')) AS name"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, ["id"], progress=1)
    assert_same_rows(table.read(), [(1, "a")])
    assert table.progress() is None


def test_manifest_is_never_overwritten(spark, tmp_path):
    manifest = HadoopPath(spark, f"{tmp_path}/1.json")
    manifest.create_whole("first")
    with pytest.raises(FileExistsError):
        manifest.create_whole("second")
    assert manifest.read_text() == "first"


def test_exports_overwrite_with_one_line_per_rank(spark, tmp_path):
    ranked_df = spark.createDataFrame(
        [(3, 7, None, 1.0), (2, 8, "Two\nLines", 2.0), (1, 9, "Kölsch, Dry", 4.5)],
        "rank int, beer_id long, beer_name string, score double",
    )
    path = tmp_path / "list"
    write_scored_list(ranked_df, str(path))
    assert path.read_text("utf-8") == '"Kölsch, Dry",4.5\nTwo Lines,2.0\nbeer 7,1.0\n'
    write_name_list(ranked_df, str(path))
    assert path.read_text("utf-8") == "Kölsch, Dry\nTwo Lines\nbeer 7\n"
    with pytest.raises(ValueError, match="one short list"):
        write_name_list(ranked_df.union(ranked_df), str(path))


def test_long_list_is_exported_without_truncation(spark, tmp_path):
    ranked_df = spark.range(12_000).selectExpr(
        "id AS rank", "0 AS beer_id", "string(id) AS beer_name"
    )
    write_name_list(ranked_df, str(tmp_path / "list"))
    assert (tmp_path / "list").read_text().split() == list(map(str, range(12_000)))


def test_only_scratch_tables_can_be_released(spark, table):
    scratch_df = materialize(spark.range(3))
    published_df = table.replace(spark.range(3))
    scratch_file = HadoopPath(spark, scratch_df.inputFiles()[0])
    release_tables(scratch_df)
    with pytest.raises(KeyError):
        release_tables(published_df)
    assert not scratch_file.exists() and published_df.count() == 3


def test_writes_split_skewed_join_when_session_conf_is_unset(spark, table):
    ratings_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id % 2 * id AS beer", "id"
    )
    joined_df = ratings_df.join(spark.range(200_000).toDF("beer").hint("merge"), "beer")
    by_partition_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("beer", "task")
        .sum("id")
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with override_spark_conf(spark, small_partition_conf | SKEW_JOIN_CONF):
        spark.conf.unset(*SKEW_JOIN_CONF)
        for write in (materialize, table.replace):
            assert write(by_partition_df).filter("beer = 0").count() > 1
        assert spark.conf.get(*SKEW_JOIN_CONF, None) is None


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_releases_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = HadoopPath(spark, materialize(outer_df).inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
