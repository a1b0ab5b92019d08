"""Test dependency ordering on synthetic graphs and forecast accuracy on held-out tables."""

from unittest.mock import patch

import numpy as np
import pytest

from tableferry.operators import dependencies, forecasts, pairing, reports, skew
from tableferry.queries import planning
from tableferry.queries.common import IMPORTS_SQL
from tableferry.schemas import COMMAND_EXITS_SCHEMA
from tableferry.session import ScratchSpace
from tableferry.sources.local_rows import create_local_dataframe
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    counting_jobs,
    connect_duckdb,
    create_log_df,
    create_status_df,
)

FIRST_IMPORTS_SQL = """(
    SELECT id, schema_name, table_name, row_count, failed FROM migration_status
    LEFT JOIN (SELECT schema_name, table_name, first(exit_code IS DISTINCT FROM 0 ORDER BY finished, exit_id) AS failed
               FROM command_exits WHERE command = 'import' GROUP BY ALL) USING (schema_name, table_name))"""


def create_catalog_df(spark, parents_by_table):
    schema = "table_schema string, table_name string, table_type string, refers_to array<string>"
    return create_local_dataframe(
        spark,
        [
            ("db", name, "BASE TABLE", parents)
            for name, parents in parents_by_table.items()
        ],
        schema,
    )


@pytest.fixture(scope="module")
def deep_catalog(spark):
    chain = {f"chain{n}": [f"chain{n - 1}"] for n in range(500)}
    cycle = {f"ring{n}": [f"ring{(n + 1) % 37}"] for n in range(37)}
    dependents = {
        "shortcut": ["chain0", "chain499", "shortcut"],
        "on_ring": ["ring3", "chain5"],
        "tie": ["ring0", "chain0"],
    }
    return create_catalog_df(spark, chain | cycle | dependents)


def test_import_levels_for_long_chain_and_cycle(deep_catalog):
    levels = dict(
        dependencies.import_levels(deep_catalog)
        .select("table_name", "import_level")
        .collect()
    )
    cyclic_levels = dict.fromkeys([*(f"ring{n}" for n in range(37)), "on_ring", "tie"])
    assert levels == {
        **{f"chain{n}": n for n in range(500)},
        "shortcut": 500,
        **cyclic_levels,
    }


def test_failures_propagate_through_long_chain_and_cycle(spark, deep_catalog):
    status_df = create_status_df(
        spark, [(name, "NNNNNNNNY", 0) for name in ("chain0", "ring0", "unlisted")]
    )
    affected = {
        row.table_name: row[2:]
        for row in dependencies.affected_by_errors(deep_catalog, status_df).collect()
    }
    assert affected == {
        **{f"chain{n}": (n, "chain0") for n in range(500)},
        **{f"ring{n}": (-n % 37, "ring0") for n in range(37)},
        **{"shortcut": (1, "chain0"), "on_ring": (6, "chain0"), "tie": (1, "chain0")},
    }


def assert_dependency_chain_resolved(spark, depth):
    """Check import levels and failure propagation when each table references the previous two and the first failed."""
    catalog_df = create_catalog_df(
        spark, {f"t{n}": [f"t{n - 1}", f"t{n - 2}"] for n in range(depth)}
    )
    levels = dependencies.import_levels(catalog_df).collect()
    assert {row.table_name: row[2:] for row in levels} == {
        f"t{n}": (min(n, 2), n) for n in range(depth)
    }
    affected = dependencies.affected_by_errors(
        catalog_df, create_status_df(spark, [("t0", "NNNNNNNNY", 0)])
    ).collect()
    assert {row.table_name: row[2:] for row in affected} == {
        f"t{n}": ((n + 1) // 2, "t0") for n in range(depth)
    }


def test_job_count_is_independent_of_dependency_depth(spark, spread_out):
    with counting_jobs(spark) as get_job_count:
        assert_dependency_chain_resolved(spark, 3)
        baseline_job_count = get_job_count()
        assert_dependency_chain_resolved(spark, 100)
        assert get_job_count() == 2 * baseline_job_count


def test_large_graph_iterations_do_not_resample_hot_keys_or_rewrite_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "LINKS_PER_TASK", 10)
    with (
        patch.object(skew.HotKeys, "of", wraps=skew.HotKeys.of) as hot_keys_spy,
        patch.object(
            ScratchSpace, "written", autospec=True, side_effect=ScratchSpace.written
        ) as write_spy,
    ):
        assert_dependency_chain_resolved(spark, 12)
    assert hot_keys_spy.call_count == 5
    assert (
        sum("parent" in call.args[1].columns for call in write_spy.call_args_list) == 3
    )


@pytest.mark.parametrize(
    "name", ["import_dependency_levels", "tables_affected_by_errors"]
)
def test_dependency_queries_handle_mixed_database_sizes(
    spark, awkward_dir, spread_out, monkeypatch, name
):
    monkeypatch.setattr(dependencies, "LINKS_PER_TASK", 40)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    query = getattr(planning, name)
    sql = getattr(planning, f"{name.upper()}_SQL")
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_forecasts_distinguish_small_and_large_tables(spark):
    profiles = {
        f"t{n}": (10, 5, 20) if n % 2 else (2_000_000, 900, 3) for n in range(1200)
    }
    status_df = create_status_df(
        spark,
        [(name, "NYNYNYNYN", row_count) for name, (row_count, *_) in profiles.items()],
    )
    events = [
        (offset, name, "IMPORT_DATA", action)
        for name in profiles
        for offset, action in ((0, "START"), (profiles[name][1], "END"))
    ]
    exit_codes = [
        int(n // 2 % failure_interval == 0)
        for n, (*_, failure_interval) in enumerate(profiles.values())
    ]
    exits = [
        (n, BASE_TIMESTAMP, "db", name, "import", exit_codes[n], None)
        for n, name in enumerate(profiles)
    ]
    forecast_args = status_df, create_catalog_df(spark, {}), forecasts.default_holdout()

    imports_df = reports.finished_imports(
        pairing.operations(create_log_df(spark, events)), status_df
    )
    for row in forecasts.predict_seconds(imports_df, *forecast_args).collect():
        assert row.predicted_seconds == pytest.approx(row.actual_seconds, rel=0.01)
    for row in forecasts.predict_failure(
        create_local_dataframe(spark, exits, COMMAND_EXITS_SCHEMA), *forecast_args
    ).collect():
        assert row.risk == pytest.approx(1 / profiles[row.table_name][2], abs=0.02)


@pytest.mark.parametrize(
    ("scale", "least_held_out", "share"), [("sf0.01", 100, 1.0), ("sf0.1", 1000, 0.8)]
)
def test_duration_forecast_outperforms_database_mean_baseline(
    spark, data_root, scale, least_held_out, share
):
    connection = connect_duckdb(data_root / scale)
    connection.register(
        "predicted",
        planning.predict_import_seconds(spark, str(data_root / scale)).toArrow(),
    )
    connection.execute(f"CREATE VIEW training AS FROM {IMPORTS_SQL} WHERE id % 5 <> 0")
    row_count, holdout_count, model_error, baseline_error = connection.execute("""
        SELECT count(*) + (SELECT count(*) FROM training), count(actual_seconds),
               avg(abs(ln(1 + predicted_seconds) - ln(1 + actual_seconds))),
               avg(abs(ln(1 + coalesce(mean, (SELECT avg(seconds_taken) FROM training))) - ln(1 + actual_seconds)))
        FROM predicted LEFT JOIN (SELECT schema_name, avg(seconds_taken) AS mean FROM training GROUP BY ALL)
        USING (schema_name)""").fetchone()
    print(f"error {model_error:.4f}, baseline {baseline_error:.4f}")
    assert (row_count,) == connection.execute(
        "SELECT count(*) FROM migration_status"
    ).fetchone()
    assert holdout_count >= least_held_out
    assert model_error <= share * baseline_error


def test_failure_forecast_outperforms_row_count_and_base_rate_baselines(
    spark, data_root
):
    connection = connect_duckdb(data_root / "sf0.1")
    connection.register(
        "predicted",
        planning.predict_import_failure(spark, str(data_root / "sf0.1")).toArrow(),
    )
    (base_rate,) = connection.execute(
        f"SELECT avg(failed::INT) FROM {FIRST_IMPORTS_SQL} WHERE id % 5 <> 0"
    ).fetchone()
    scored_pdf = connection.execute(f"""
        SELECT t.failed, p.failed IS NOT DISTINCT FROM t.failed AS same_label, risk, row_count
        FROM (FROM {FIRST_IMPORTS_SQL} WHERE id % 5 = 0 OR failed IS NULL) t
        FULL JOIN predicted p USING (schema_name, table_name)""").df()
    assert (
        scored_pdf.same_label.all()
        and scored_pdf.risk.notna().all()
        and scored_pdf.row_count.notna().all()
    )

    scored_pdf = scored_pdf.dropna()
    failed = scored_pdf.failed.to_numpy(bool)

    def roc_auc(score):
        return (score.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()

    def log_loss(risk):
        return -np.log(np.where(failed, risk, 1 - risk)).mean()

    print(
        roc_auc(scored_pdf.risk),
        roc_auc(scored_pdf.row_count),
        log_loss(scored_pdf.risk),
        log_loss(base_rate),
    )
    assert failed.sum() >= 100
    assert roc_auc(scored_pdf.risk) >= roc_auc(scored_pdf.row_count)
    assert log_loss(scored_pdf.risk) <= log_loss(base_rate)


def test_forecasts_stay_in_range_on_edge_case_tables(spark, awkward_dir):
    seconds = [
        row.predicted_seconds
        for row in planning.predict_import_seconds(spark, awkward_dir).collect()
    ]
    risks = [
        row.risk
        for row in planning.predict_import_failure(spark, awkward_dir).collect()
    ]
    assert seconds and all(0 <= value < float("inf") for value in seconds)
    assert risks and all(0 < risk < 1 for risk in risks)


@pytest.mark.parametrize("tables", [6, 40])
def test_forecasts_handle_constant_training_labels(spark, tables):
    names = [f"t{n}" for n in range(tables)]
    status_df = create_status_df(
        spark, [(name, "NYNYNYNYN", n * n) for n, name in enumerate(names)]
    )
    log_df = create_log_df(
        spark,
        [
            (offset, name, "IMPORT_DATA", action)
            for name in names
            for offset, action in ((0, "START"), (20, "END"))
        ],
    )
    successes = [
        (n, BASE_TIMESTAMP, "db", name, "import", 0, None)
        for n, name in enumerate(names)
    ]
    exits_df = create_local_dataframe(spark, successes, COMMAND_EXITS_SCHEMA)
    forecast_args = status_df, create_catalog_df(spark, {}), forecasts.default_holdout()

    predictions = forecasts.predict_seconds(
        reports.finished_imports(pairing.operations(log_df), status_df), *forecast_args
    ).collect()
    assert [row.predicted_seconds for row in predictions] == pytest.approx(
        [20] * (tables // 5)
    )
    assert all(
        0 < row.risk < 0.1
        for row in forecasts.predict_failure(exits_df, *forecast_args).collect()
    )
