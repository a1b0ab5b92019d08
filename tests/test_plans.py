"""Test the physical plan properties that determine query performance at scale."""

import re
from unittest.mock import Mock

import pytest

from tableferry.operators import log_audit, pairing
from tableferry.operators.skew import build_bloom_filter
from tableferry.queries import (
    durations,
    file_checks,
    log_checks,
    progress,
    discover_queries,
    work_queues,
)
from tableferry.session import get_shared_folder
from tableferry.sources.tables import read_table, read_tables
from tests.support import counting_jobs

pytestmark = pytest.mark.usefixtures("spread_out")


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "group", [progress, work_queues, file_checks], ids=lambda module: module.__name__
)
def test_reports_run_in_jvm_and_use_only_equi_joins(spark, sample_dir, group):
    for name, query in discover_queries(group).items():
        plan = get_executed_plan(query(spark, sample_dir))
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow|Pandas|collect_", plan
        ), name
        # These queries explicitly broadcast only the aggregates carried between slices of hot groups.
        assert all(
            "_piece" in join for join in re.findall("BroadcastHashJoin.*", plan)
        ), name


def test_pairing_aggregates_log_once_and_prunes_message_column(spark, sample_dir):
    result_df = progress.rows_imported(spark, sample_dir)
    result_df.collect()
    plan = get_executed_plan(result_df)
    assert len(re.findall(r"FileScan parquet \[[^\]]*created", plan)) <= 2
    assert "message" not in plan
    assert "EqualTo(category,IMPORT_DATA)" in plan


def test_log_checks_share_one_shuffle(spark, sample_dir):
    plan = get_executed_plan(log_checks.validate_log(spark, sample_dir))
    assert not re.search(r"Exchange hashpartitioning\([^)]*category", plan)


def test_log_audit_samples_and_splits_skewed_log_once(spark, awkward_dir):
    with counting_jobs(spark) as get_job_count:
        plan = get_executed_plan(
            log_audit.find_log_problems(
                *read_tables(spark, awkward_dir, "migration_log", "migration_status")
            )
        )
        assert get_job_count() <= 3
    assert (
        "ExistingRDD" in plan
        and len(re.findall(r"FileScan parquet \[[^\]]*created", plan)) == 1
    )


def test_bloom_filter_limits_reshuffle_to_end_events_of_unresolved_operations(
    spark, sample_dir
):
    plan = get_executed_plan(
        pairing.operations(read_table(spark, sample_dir, "migration_log"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*_salt.*\n.*Project.*\n.*Filter.*bit_get", plan
    )
    keys_df = spark.range(100_000)
    subset_df = spark.range(0, 100_000, 250)
    filtered_df = keys_df.where(build_bloom_filter(subset_df, ["id"]))
    assert (
        subset_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 1.5 * subset_df.count()
    )


def test_table_attempts_shuffles_once_without_skew(spark, sample_dir):
    assert (
        get_executed_plan(durations.table_attempts(spark, sample_dir)).count("Exchange")
        == 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
