import json
from collections import Counter

import pytest

from armazem.jobs.landing import Landing, api_dead_letters, land_api_responses
from armazem.jobs.sql import LANDED_FIELDS_SQL
from armazem.sources.readers import read_cep_json
from armazem.streaming.api import ContinuousLanding, stream_land_api_responses
from tests.shop import RESPONSES
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    create_df,
    run_sql,
    write_tables,
)


def read_landed_lines(raw_root):
    files = raw_root.glob("api_data/**/part-*")
    return sorted(
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "no_rows"])
def test_accepted_responses_land_with_full_body_and_fetched_at(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    landed_df = land_api_responses(spark, data_dir, str(tmp_path))
    assert read_landed_lines(tmp_path) == sorted(
        row.document for row in landed_df.collect()
    )
    assert_matches_sql(landed_df.drop("document"), LANDED_FIELDS_SQL, data_dir)
    responses_by_id = {
        response["request_id"]: response
        for response in run_sql("FROM api_responses", data_dir).to_pylist()
    }
    for row in landed_df.collect():
        response = responses_by_id[row.request_id]
        fetch_metadata = {
            "fetched_at": response["called_at"].isoformat(timespec="microseconds")
        }
        assert (
            json.loads(row.document, parse_float=str)
            == json.loads(response["body"], parse_float=str) | fetch_metadata
        )


def test_writes_unescaped_json_lines_without_losing_same_second_documents(
    spark, tmp_path
):
    landing = Landing(spark, str(tmp_path))
    landing.land(create_df(spark, "api_responses", RESPONSES))
    assert read_landed_lines(tmp_path) == [
        '{"cep":"22222111","city":"Sé","fetched_at":"2025-03-09T02:30:00.000000"}',
        '{"geo":{"x":2.0},"fetched_at":"2025-03-09T02:30:00.500000"}',
    ]
    assert collect_row_counts(landing.documents(), "file_key") == {
        ("api_data/cep_data_20250309_023000.json",): 2
    }
    assert read_cep_json(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize("job", [land_api_responses, stream_land_api_responses])
def test_landing_preserves_numeric_literals(spark, tmp_path, job):
    fields_template = '"cep":13010111.0,"big":1e400,"geo":{"a":[1.10,"%s"],"lat":-23.550520123456789012}'
    body = '{"fetched_at":1.5,' + fields_template % "\\ud83e\\uddf9" + "}"
    data_dir = write_tables(
        tmp_path / "data", api_responses=[(*RESPONSES[0][:-1], body)]
    )
    assert collect_row_counts(job(spark, data_dir, f"{tmp_path}/raw"), "cep") == {
        ("13010111.0",): 1
    }
    assert read_landed_lines(tmp_path / "raw") == [
        "{" + fields_template % "🧹" + ',"fetched_at":"2025-03-09T02:30:00.000000"}'
    ]


def test_stream_result_reflects_landed_files(spark, tmp_path):
    job = ContinuousLanding(spark, f"{tmp_path}/raw")
    assert (
        job.catch_up(write_tables(tmp_path / "data", api_responses=RESPONSES)).count()
        == 5
    )
    for file in tmp_path.glob("raw/api_data/**/part-*"):
        file.unlink()
    assert collect_row_counts(job.result(), "destination") == {("dead_letter",): 3}


def test_landing_preserves_all_fields_of_wide_response(spark, tmp_path):
    fields = {f"field{i}": "é" for i in range(20_000)}
    data_dir = write_tables(
        tmp_path, api_responses=[(*RESPONSES[0][:-1], json.dumps(fields))]
    )
    assert (
        json.loads(land_api_responses(spark, data_dir).first().document).items()
        > fields.items()
    )


def test_rejected_responses_are_dead_lettered_with_error_details(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.land(create_df(spark, "api_responses", RESPONSES))
    dead_letters = {row.request_id: row for row in landing.dead_letters().collect()}
    assert [dead_letters[request_id].reason for request_id in (3, 4, 5)] == [
        "bad_status",
        "bad_body",
        "no_response",
    ]
    assert "503" in dead_letters[3].error
    assert dead_letters[4].body == "not json"


@pytest.mark.parametrize("raw_root", ["", None])
def test_landing_zone_requires_raw_root(spark, raw_root):
    with pytest.raises(ValueError, match="no raw folder"):
        Landing(spark, raw_root)


def test_landing_deduplicates_redelivered_responses(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    for batch in (RESPONSES[1:4], RESPONSES * 2, RESPONSES):
        landing.land(create_df(spark, "api_responses", batch))
    assert len(read_landed_lines(tmp_path)) == 2
    assert collect_row_counts(landing.dead_letters(), "request_id") == Counter(
        [(3,), (4,), (5,)]
    )


def test_next_run_completes_interrupted_landing(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Landing, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            Landing(spark, str(tmp_path)).land(
                create_df(spark, "api_responses", RESPONSES[:1])
            )
    Landing(spark, str(tmp_path)).land(create_df(spark, "api_responses", RESPONSES[1:]))
    assert len(read_landed_lines(tmp_path)) == 2


def test_rerun_does_not_duplicate_dead_letters(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", api_responses=RESPONSES)
    assert [
        api_dead_letters(spark, data_dir, f"{tmp_path}/raw").count() for _ in range(2)
    ] == [3, 3]
