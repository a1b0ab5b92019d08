"""Test that data that grows with the input is never collected in one process or task, even if Spark estimates it is small."""

import re

import pytest

from tableferry.operators import log_audit, skew
from tableferry.queries import file_checks, finishing, log_checks
from tableferry.session import ScratchSpace
from tests.support import create_log_df, create_status_df

# Synthetic dumps with intentionally invalid data.
DUMPS = {
    "db/parent": "CREATE TABLE `parent` (`id` int, PRIMARY KEY (`id`));\nINSERT INTO `parent` VALUES (1),(2),(2);",
    "db/child": """CREATE TABLE `child` (`to` int NOT NULL, FOREIGN KEY (`to`) REFERENCES `parent` (`id`));
        INSERT INTO `child` VALUES (1),(3),(NULL);""",
    "db/damaged": "CREATE TABLE `damaged` (`id` int);\nINSERT INTO `damaged` VALUES (1),('x');",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.mark.parametrize(
    "query",
    [
        finishing.cutover_readiness,
        file_checks.missing_staged_files,
        log_checks.false_completions,
        log_checks.logged_count_mismatches,
        log_checks.rebuild_status_from_log,
    ],
)
def test_cutover_checks_do_not_broadcast(spark, awkward_dir, query):
    assert "Broadcast" not in get_executed_plan(query(spark, awkward_dir))


def test_log_audit_scales_partitions_with_log_size_and_sorts_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PROBE", 1)
    monkeypatch.setattr(log_audit, "ROWS_PER_TASK", 10)
    status_df = create_status_df(spark, [("t0", "NNNNNNNNN", 0)])
    for num_tasks in (
        factor * spark.sparkContext.defaultParallelism for factor in (2, 6)
    ):
        log_df = create_log_df(
            spark, [(0, f"t{n}", "DUMP_DATA", "START") for n in range(10 * num_tasks)]
        )
        plan = get_executed_plan(log_audit.find_log_problems(log_df, status_df))
        assert set(
            re.findall(r"Exchange hashpartitioning\(.*table_name#\d+, (\d+)\)", plan)
        ) == {str(num_tasks)}
        assert len(re.findall(r"Sort \[.*category", plan)) == 1
        assert "Broadcast" not in plan


def test_key_exceeding_task_row_limit_is_hot_regardless_of_share(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PROBE", 1)
    df = spark.range(1000).selectExpr("greatest(id, 29) AS key")
    hot_keys = skew.HotKeys.of(df, ["key"], task_rows=20)
    assert (hot_keys.estimated_rows, df.filter(hot_keys.holds()).count()) == (1000, 30)
