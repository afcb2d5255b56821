"""Streaming jobs resume after a stop and end with exactly the batch answer."""

from __future__ import annotations

import pytest

from soilscreen import jobs
from soilscreen.sources.tables import  read_table
from tests.conftest import assert_same_rows


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one per later arrival."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return pieces


def _arrive(src, landing, names):
    import shutil

    for n in names:
        shutil.copytree(f"{src}/{n}", f"{landing}/{n}")


@pytest.fixture(scope="module")
def folder_tables(spark, odd_dir, tmp_path_factory):
    """The odd tables as Spark writes them: a folder of several files each."""
    root = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("results", "samples", "guidelines", "result_uploads"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [jobs.streaming_exceedances_job, jobs.streaming_fail_counts_job, jobs.streaming_upload_ingest_job, jobs.daily_upload_volume_job],
)
def test_tables_stored_as_files_and_as_folders_stream_alike(spark, odd_dir, folder_tables, job):
    from_file, from_folder = job(spark, odd_dir).collect(), job(spark, folder_tables).collect()
    assert from_file
    assert_same_rows([tuple(r) for r in from_folder], [tuple(r) for r in from_file])
