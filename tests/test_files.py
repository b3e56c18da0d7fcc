"""Tests for the CSV run log, vector files and the SQL database. All log lines and rows are synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postlens.plans.reports import EnergyReport
from postlens.plans.retention import retention_job
from postlens.plans.upserts import upsert_clusters
from postlens.queries.inputs import read_table
from postlens.sources.run_log import read_run_log, stream_run_log
from postlens.sources.tables import (
    DAILY_ENERGY,
    POST_CLUSTERS,
    POST_TABLES,
    POST_VECTORS,
    POSTS,
    SchemaMismatchError,
)
from postlens.sources.vector_files import (
    export_vectors,
    import_vectors,
    read_vector_texts,
)
from postlens.streaming.totals import daily_energy_stream
from tests.helpers import collect_by_post_id, make_df, session_options, make_vector


def test_each_log_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "old log.csv").write_text(
        "energy_consumed,emissions,duration,project_name\n1,0.5,60,ml\n"
    )
    (tmp_path / "new.csv").write_text(
        "timestamp,project_name,region,duration,emissions,energy_consumed,gpu_energy\r\n"
        '2024-01-30T07:00:00,ml,"north, east",120,oops,2,0.25\r\n'
        "soon,,,NaN,1,4,\r\n"
    )
    report = EnergyReport(spark, str(tmp_path))
    assert set(report.totals().collect()) == {
        ("job", "ml", 1, 3, 500, 3, 2),
        ("total", "all", 0, 7, 1500, 3, 3),
    }
    assert report.components().collect() == [("GPU", 0.25, 1)]
    assert report.series().drop("run_time").collect() == [(None, 0)]
    assert {row.energy_consumed: row.rank for row in report.detail().collect()} == {
        2: 1,
        1: 2,
        4: 2,
    }

    minimal_report = EnergyReport(spark, str(tmp_path / "old log.csv"))
    assert (
        minimal_report.components().count(),
        minimal_report.series().count(),
        minimal_report.detail().count(),
    ) == (0, 0, 1)


def test_large_log_is_scanned_once_across_multiple_partitions(spark, tmp_path, capsys):
    (tmp_path / "log.csv").write_text(
        "project_name,duration,emissions,energy_consumed\n" + "ml,60,0,1\n" * 20_000
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        log_df = read_run_log(spark, str(tmp_path))
        log_df.explain()
        partition_counts = (
            log_df.filter("project_name = 'ml'")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert capsys.readouterr().out.count("FileScan") == 1
    assert (
        len(partition_counts) == 4
        and sum(row["count"] for row in partition_counts) == log_df.count() == 20_000
    )


def test_log_stream_handles_extra_and_missing_columns(spark, store, tmp_path):
    header = [
        "energy_consumed",
        "region",
        "timestamp",
        "project_name",
        "duration",
        "emissions",
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "runs.csv").write_text(
        ",".join(header) + "\n2,north,2024-01-30T07:00:00,ml,60,0.5\n"
    )
    daily_energy_stream(
        store,
        stream_run_log(spark, str(tmp_path / "log"), header),
        str(tmp_path / "progress"),
    )
    assert store.read(DAILY_ENERGY).collect() == [("ml", date(2024, 1, 30), 1, 2, 500)]


@pytest.mark.parametrize(
    "content", [None, "", "project_name,duration,emissions,energy_consumed\n"]
)
def test_missing_or_empty_log_produces_empty_report(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "log.csv").write_text(content)
    report = EnergyReport(spark, str(tmp_path / "log.csv"))
    assert all(
        view().isEmpty()
        for view in (report.totals, report.components, report.series, report.detail)
    )


@pytest.mark.parametrize("header", ["project_name,energy_consumed", "some,other,file"])
def test_log_missing_required_columns_is_rejected(spark, tmp_path, header):
    (tmp_path / "log.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaMismatchError):
        EnergyReport(spark, str(tmp_path))


@pytest.mark.parametrize("largest_exponent", [1, 9, 37])
def test_exported_values_match_printf_formatting(spark, tmp_path, largest_exponent):
    rng = np.random.default_rng(1)
    samples = rng.standard_normal(2000) * 10.0 ** rng.integers(
        -12, largest_exponent, 2000
    )
    values = np.float32(
        [0, 0.5, -0.25, 2**-9, 3 * 2**-9, -1e-12, 0.999999999, -9.999999, *samples]
    ).tolist()
    rows = [
        {"post_id": "a", "embedding": values},
        {"post_id": "b", "embedding": []},
        {"post_id": "c"},
    ]
    export_vectors(make_df(spark, POST_VECTORS, rows), str(tmp_path / "out"))
    expected = "[" + ",".join(f"{value:.8f}" for value in values) + "]"
    assert collect_by_post_id(
        read_vector_texts(spark, str(tmp_path / "out")), "embedding_text"
    ) == {"a": expected, "b": "[]"}


@pytest.mark.parametrize(
    "text",
    ["", "[]", "[1]", "[1,2,3]", "1,2", "[1,2", "[1,x]", "[1,]", "[1,NaN]", "[1,2]]"],
)
def test_malformed_vectors_are_rejected(spark, tmp_path, text):
    (tmp_path / "vectors.csv").write_text(
        f'post_id,embedding_text\ngood,"[1,-2e-1]"\nbad,"{text}"\n'
    )
    with pytest.raises(PySparkException, match="for post bad"):
        import_vectors(spark, str(tmp_path), width=2).collect()


def make_clusters_df(spark, **clusters):
    return make_df(
        spark,
        POST_CLUSTERS,
        [
            {"post_id": post_id, "cluster_id": cluster_id}
            for post_id, cluster_id in clusters.items()
        ],
    )
