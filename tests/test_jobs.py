from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from lauter import Lake
from lauter.plans.job import InvalidJob, Job, StepFailed, run_job
from lauter.plans.operations import OPERATIONS
from tests.support.frames import assert_rows_equal, create_df, collect_tuples
from tests.support.streams import StreamInputDir, write_landing_file

KEY_VALUE_SCHEMA = "key string, value int"
APPEND_STEP = {
    "operation": "append",
    "inputs": {"rows": "given"},
    "params": {"table": "written"},
}


def follow_pairs(session, path):
    return session.readStream.schema(KEY_VALUE_SCHEMA).parquet(path)


def start_copy(pairs, folder):
    return pairs.writeStream.trigger(availableNow=True).start(
        f"{folder}/rows", checkpointLocation=f"{folder}/progress"
    )


def run(lake, *steps, **options):
    return run_job(
        lake,
        Job.from_json("test", {"steps": steps}),
        frames={"given": create_df(KEY_VALUE_SCHEMA, [("a", 1)])},
        **options,
    )


@pytest.mark.parametrize(
    ("step", "complaint"),
    [
        ({"operation": "ferment"}, "no operation 'ferment'"),
        ({"operation": "no_such_package:ferment"}, "no_such_package"),
        (
            {"operation": "add_clean_url", "inputs": {"rows": "missing"}},
            "output 'missing'",
        ),
        (
            {
                "operation": "add_clean_url",
                "inputs": {"rows": "given"},
                "params": {"colour": 1},
            },
            "colour",
        ),
        ({"operation": "require_columns", "inputs": {"rows": "given"}}, "columns"),
        (
            {"operation": "read_files", "params": {"path": "${source}"}},
            "argument 'source'",
        ),
        ({"operation": "read_files", "parameters": {}}, "parameters"),
    ],
)
def test_invalid_job_is_rejected_before_any_write(lake, step, complaint):
    with pytest.raises(InvalidJob, match=complaint) as exc_info:
        run(lake, APPEND_STEP, step)
    assert exc_info.value.step == 2
    assert not lake.table("written").exists


def test_job_stops_at_first_failure_and_reports_step(lake):
    unknown_aggregate = {"keys": "key", "metrics": [["middle", "value", "median"]]}
    with pytest.raises(StepFailed, match="step 2.*median"):
        run(
            lake,
            APPEND_STEP,
            {
                "operation": "aggregate",
                "inputs": {"rows": "given"},
                "params": unknown_aggregate,
            },
            APPEND_STEP,
        )
    assert lake.read("written").count() == 1


def test_custom_operations_accept_arguments_and_inputs_override_params(lake):
    def scale(rows, factors):
        return rows.withColumn("value", col("value") * factors["by"][0])

    params = {"rows": "ignored", "factors": {"by": ["${factor}"]}}
    step = {
        "operation": "scale",
        "inputs": {"rows": "given"},
        "params": params,
        "output": "scaled",
    }
    assert_rows_equal(
        run(lake, step, arguments={"factor": 3}, operations={"scale": scale})["scaled"],
        [("a", 3)],
    )


def test_imported_functions_receive_session_and_their_streams_are_awaited(
    lake, tmp_path
):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    input_dir.deliver(("a", 1))
    read_step = {
        "function": "follow_pairs",
        "inputs": {"session": "spark"},
        "params": {"path": input_dir.path},
    }
    write_step = {
        "function": "start_copy",
        "inputs": {"pairs": "new"},
        "params": {"folder": str(tmp_path)},
    }
    run(
        lake,
        {"module": __name__, **read_step, "output": "new"},
        {"module": __name__, **write_step},
    )
    assert not lake.spark.streams.active
    assert_rows_equal(lake.spark.read.parquet(f"{tmp_path}/rows"), [("a", 1)])


def test_run_arguments_override_job_defaults(lake):
    step = {
        "operation": "select",
        "inputs": {"rows": "given"},
        "params": {"columns": ["${pick}"]},
        "output": "picked",
    }
    job = Job.from_json("test", {"arguments": {"pick": "key"}, "steps": [step]})
    for arguments, column in [({}, "key"), ({"pick": "value"}, "value")]:
        assert run_job(
            lake, job, arguments, {"given": create_df(KEY_VALUE_SCHEMA, [])}
        )["picked"].columns == [column]


def test_any_dataframe_can_be_quarantined(lake):
    run(
        lake,
        {"operation": "as_quarantined", "inputs": {"rows": "given"}, "output": "given"},
        APPEND_STEP,
    )
    quarantined_df = (
        lake.read("written").filter("ingestion_time IS NOT NULL").drop("ingestion_time")
    )
    assert_rows_equal(quarantined_df, [("a", 1, "json_parse_error")])


def test_rerun_after_second_branch_failure_writes_no_duplicates(lake, awkward_archive):
    def fail_in_second_branch(rows, keys):
        if "brewery_type" in keys:
            raise OSError
        return OPERATIONS["deduplicate"](rows, keys)

    arguments = {"history_path": f"{awkward_archive}/silver_history.parquet"}
    with pytest.raises(StepFailed, match="step 6"):
        run_job(
            lake,
            "breweries_ever_listed",
            arguments,
            operations={"deduplicate": fail_in_second_branch},
        )
    first_branch_rows = collect_tuples(lake.read("ever_listed_by_state"))
    run_job(lake, "breweries_ever_listed", arguments)
    assert_rows_equal(lake.read("ever_listed_by_state"), first_branch_rows)
    assert not lake.read("ever_listed_by_brewery_type").isEmpty()


@pytest.mark.parametrize("reader", ["read_files", "read_stream"])
@pytest.mark.parametrize("writer", ["merge_insert", "insert_unseen", "upsert"])
def test_job_file_merges_batch_and_streaming_sources(lake, tmp_path, reader, writer):
    input_dir = StreamInputDir(KEY_VALUE_SCHEMA)
    input_dir.deliver(("a", 1), ("b", 2))
    steps = [
        {"operation": reader, "params": {"path": input_dir.path}, "output": "rows"},
        {
            "operation": writer,
            "inputs": {"rows": "rows"},
            "params": {"table": "merged", "keys": "key"},
        },
        {"operation": "read_table", "params": {"table": "merged"}, "output": "merged"},
    ]
    (tmp_path / "job.json").write_text(json.dumps({"steps": steps}))
    for _ in range(2):
        assert_rows_equal(
            run_job(lake, str(tmp_path / "job.json"))["merged"], [("a", 1), ("b", 2)]
        )


def test_job_infers_schema_writes_two_namespaces_and_resumes_from_custom_checkpoints(
    lake, tmp_path
):
    folders = ("bronze_root", "schema_location", "silver_progress", "gold_progress")
    paths = {name: str(tmp_path / name) for name in folders}
    table_names = {
        layer: f"{lake.namespace}_{layer}.breweries" for layer in ("silver", "gold")
    }
    first_file = write_landing_file(
        tmp_path / "bronze_root",
        "2026-01-01",
        "1.json",
        {"id": "a", "Zip": 1},
        {"state": "no id"},
    )
    run_job(lake, "ingest_to_gold", paths | table_names)
    first_file.write_text('{"id": "read twice"}')
    write_landing_file(
        tmp_path / "bronze_root",
        "2026-01-02",
        "2.json",
        {"id": "b", "state": "B", "county": "Fen"},
    )
    for _ in range(2):
        run_job(
            Lake(lake.spark, lake.root, lake.namespace),
            "ingest_to_gold",
            paths | table_names,
        )

    silver_df = lake.spark.table(table_names["silver"]).select(
        "id", "zip", "_rescued_data"
    )
    assert_rows_equal(silver_df, [("a", "1", None), ("b", None, '{"county":"Fen"}')])
    assert_rows_equal(lake.spark.table(table_names["gold"]), [(None, 1), ("B", 1)])
    assert len(list(tmp_path.glob("schema_location/*.json"))) == 1
    assert len(list(tmp_path.glob("*_progress/*/commits/[0-9]"))) == 4


def test_ingest_step_supports_schema_evolution(lake, tmp_path):
    for day, record in [("2026-01-01", {"id": "a"}), ("2026-01-02", {"county": "Fen"})]:
        write_landing_file(tmp_path, day, "pull.json", record)
        run(
            lake,
            {
                "operation": "ingest_json",
                "params": {"root": str(tmp_path), "table": "records", "evolve": True},
            },
        )
    assert_rows_equal(
        lake.read("records").select("id", "county"), [("a", None), (None, "Fen")]
    )
