"""Streaming jobs: a stop and restart neither loses nor double-counts rows."""

import os

import pyarrow.parquet as pq
import pytest

from cadence import load_tables
from cadence.operators.environments import environment_presence
from cadence.operators.frequency import derive_deployment_month, monthly_counts
from cadence.streaming import deployments as streams


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def write_slices(small, folder, parts):
    """Write the deployment rows, in id order, as ``parts`` files; return their paths."""
    table = pq.read_table(os.path.join(small, "deployment.parquet")).sort_by("deploymentid")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def run_in_two_halves(tmp_path, small, start, read):
    staged = tmp_path / "staged"
    staged.mkdir()
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    paths = write_slices(small, str(staged), 4)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, incoming / os.path.basename(p))
        start(str(incoming), output, checkpoint).awaitTermination()
    return read(output)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_monthly_counts_survive_restart(spark, small, tmp_path):
    t = load_tables(spark, small)

    def start(folder, output, checkpoint):
        return streams.start_monthly_counts(spark, streams.deployment_stream(spark, folder, 1), t.application,
                                            t.environment, output, checkpoint)

    got = run_in_two_halves(tmp_path, small, start, lambda out: streams.read_latest_versions(
        spark, out, ["scope", "application", "environment", "month"],
        ["scope", "application", "environment", "month", "frequency"]))
    assert rows(got) == rows(monthly_counts(derive_deployment_month(t)))


def test_latest_deployment_survives_restart(spark, small, tmp_path):
    t = load_tables(spark, small)

    def start(folder, output, checkpoint):
        return streams.start_latest_deployment(streams.deployment_stream(spark, folder, 1), output, checkpoint)

    got = run_in_two_halves(tmp_path, small, start, lambda out: streams.read_latest_deployments(spark, out))
    valid = t.deployment.where("deploymentid > 0 AND appid IS NOT NULL")
    want = valid.groupBy("appid", "envid").agg({"deploymentid": "max"}).withColumnRenamed("max(deploymentid)", "deploymentid")
    want = want.join(valid.select("deploymentid", "startts").distinct(), "deploymentid").select(
        "appid", "envid", "deploymentid", "startts")
    assert rows(got) == rows(want)


def test_presence_stream_emits_each_pair_once(spark, small, tmp_path):
    t = load_tables(spark, small)

    def start(folder, output, checkpoint):
        return streams.start_environment_presence(streams.deployment_stream(spark, folder, 1), t.application,
                                                  t.environment, output, checkpoint)

    got = run_in_two_halves(tmp_path, small, start,
                            lambda out: spark.read.schema("appid bigint, environment string").parquet(out))
    emitted = rows(got)
    assert len(emitted) == len(set(emitted))
    assert emitted == rows(environment_presence(t))
