"""Tests for prompts, scorer calls and validation results. All responses and the API key are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest

from tests.support import assert_rows, parse_utc_datetime, collect_rows, fetch_sql_rows
from tillgate.datasets import ORDER_UPDATE_SCHEMA, ORDERS
from tillgate.jobs.derived_tables import CHUNK_VERDICTS, score_update_chunks
from tillgate.plans.scoring import build_validation_prompts
from tillgate.quality import scorers, verdicts
from tillgate.quality.scoring import build_dataset_prompts
from tillgate.session import scoped_conf, create_local_dataframe


def make_scorer_reply(score) -> str:
    return json.dumps(
        {verdicts.SCORE_KEY: score, verdicts.ISSUES_KEY: ["Odd ids", 3, "Late"]}
    )


@pytest.fixture
def updates(spark):
    rows = [
        (n, n // 45, parse_utc_datetime("2019-01-01"), f"o{n}", *[None] * 7)
        for n in range(50)
    ]
    return create_local_dataframe(spark, rows[::-1] + rows[:5], ORDER_UPDATE_SCHEMA)


def test_replies_are_evaluated_by_lenient_and_strict_quality_gates(spark):
    issues = ["Odd ids", "Late"]
    cases = [
        ("answered", make_scorer_reply(7), "scored", issues, True, True),
        ("answered", make_scorer_reply(6.99), "scored", issues, False, False),
        (
            "answered",
            f"Sure:\n```json\n{make_scorer_reply(9)}\n```\n```json\n{make_scorer_reply(1)}```",
            "scored",
            issues,
            True,
            True,
        ),
        (
            "answered",
            f"```json{make_scorer_reply(9)}\N{NO-BREAK SPACE}",
            "scored",
            issues,
            True,
            True,
        ),
        ("answered", "{}", "unscored", [], True, False),
        ("skipped", None, "skipped", None, True, False),
        ("failed", make_scorer_reply(9), "error", None, False, False),
    ]
    invalid_replies = [
        f"```\n{make_scorer_reply(9)}\n```",
        f"{make_scorer_reply(9)} Done.",
        f"[{make_scorer_reply(9)}]",
        make_scorer_reply(None),
        make_scorer_reply("8"),
        "9",
        None,
    ]
    cases += [
        ("answered", text, "error", None, False, False) for text in invalid_replies
    ]

    replies = create_local_dataframe(
        spark, [case[:2] for case in cases], "outcome string, reply_text string"
    )
    pass_conditions = map(
        verdicts.passes, (verdicts.LENIENT_DEFAULT_SCORE, verdicts.STRICT_DEFAULT_SCORE)
    )
    assert (
        collect_rows(
            verdicts.with_validation_result(replies).select(
                "outcome", "reply_text", "status", "issues", *pass_conditions
            )
        )
        == cases
    )


def test_prompts_contain_first_rows_of_each_batch_unchanged(spark, odd_dir):
    rows = fetch_sql_rows(
        "SELECT DISTINCT * FROM order_updates ORDER BY update_id", odd_dir
    )
    prompts = collect_rows(build_validation_prompts(spark, odd_dir))
    assert sorted(prompt[0] for prompt in prompts) == sorted({row[1] for row in rows})
    for batch_id, sample_size, last_id, sample, prompt in prompts:
        first_rows = [row for row in rows if row[1] == batch_id][:5]
        assert (sample_size, last_id) == (len(first_rows), first_rows[-1][0])
        assert [
            (list(record), tuple(record.values())) for record in json.loads(sample)
        ] == [(list(ORDERS.columns), row[3:]) for row in first_rows]
        for substring in (
            "orders",
            f"{sample_size} rows",
            sample,
            verdicts.SCORE_KEY,
            verdicts.ISSUES_KEY,
        ):
            assert substring in prompt


def test_dataset_prompt_samples_same_source_rows_regardless_of_partitioning(updates):
    df = updates.select("update_id", "order_id", "order_status").distinct()
    ((_, sample_size, sample, _),) = prompts = collect_rows(
        build_dataset_prompts({"orders": df})
    )
    assert sample_size == 5 and {
        tuple(row.values()) for row in json.loads(sample)
    } < set(collect_rows(df))
    assert collect_rows(build_dataset_prompts({"orders": df.repartition(3)})) == prompts


def test_each_chunk_is_scored_once_and_failures_are_isolated(store, updates, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_scorer(request):
        (calls_dir / uuid.uuid4().hex).write_text(request)
        first_order_id = json.loads(request)[0]["order_id"]
        if first_order_id == "o20":
            raise TimeoutError("no answer")
        return json.dumps(
            {"quality_score_1_to_10": {"o0": 9, "o40": 8, "o45": 7}[first_order_id]}
        )

    chunks = score_update_chunks(store, updates, fake_scorer, calls_per_task=2)
    assert_rows(
        chunks.select("batch_id", "chunk_no", "sample_size", "error_text"),
        [
            (0, 0, 20, None),
            (0, 1, 20, "TimeoutError: no answer"),
            (0, 2, 5, None),
            (1, 0, 5, None),
        ],
    )
    assert_rows(
        verdicts.combine_chunks(store.read(CHUNK_VERDICTS), ["batch_id"]),
        [(0, 3, 1, 8.0, "error", False), (1, 1, 0, 7.0, "scored", True)],
    )
    sent_order_ids = [
        row["order_id"]
        for call_file in calls_dir.iterdir()
        for row in json.loads(call_file.read_text())
    ]
    assert sorted(sent_order_ids) == sorted(f"o{n}" for n in range(50))


def test_chunks_are_skipped_without_scorer(store, updates):
    batches = verdicts.combine_chunks(
        score_update_chunks(store, updates, None),
        ["batch_id"],
        verdicts.LENIENT_DEFAULT_SCORE,
    )
    assert_rows(
        batches, [(0, 3, 0, None, "skipped", True), (1, 1, 0, None, "skipped", True)]
    )


def test_non_string_reply_is_recorded_as_error(store, updates):
    chunks = score_update_chunks(store, updates, lambda request: {"score": 9})
    assert_rows(
        chunks.select("error_text").distinct(),
        [("TypeError: The scorer answered with dict, not text.",)],
    )


@pytest.fixture
def endpoint(monkeypatch):
    """Mock ``urlopen`` to record requests and fail with the given HTTP statuses before succeeding."""

    def mock_endpoint(*statuses):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if len(requests) <= len(statuses):
                raise urllib.error.HTTPError(
                    request.full_url, statuses[len(requests) - 1], "trouble", None, None
                )
            return io.BytesIO(
                json.dumps(
                    {"choices": [{"message": {"content": make_scorer_reply(8)}}]}
                ).encode()
            )

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return mock_endpoint


MODEL = scorers.HostedModel(
    "https://scorer.invalid/chat", "judge", first_pause_seconds=0
)


def test_hosted_model_retries_transient_errors(endpoint, monkeypatch):
    monkeypatch.setenv(scorers.API_KEY_ENV_VAR, "made-up-key")
    requests = endpoint(429, 503)
    assert MODEL("Is this fine?") == make_scorer_reply(8)

    assert (
        len(requests) == 3
        and requests[-1].get_header("Authorization") == "Bearer made-up-key"
    )
    expected_payload = {
        "model": "judge",
        "temperature": 0,
        "messages": [{"role": "user", "content": "Is this fine?"}],
    }
    assert json.loads(requests[-1].data) == expected_payload


@pytest.mark.parametrize("statuses", [[401], [503] * 4])
def test_hosted_model_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, statuses
):
    requests = endpoint(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        MODEL("Is this fine?")
    assert len(requests) == len(statuses)


def test_hosted_model_is_serializable_to_executors(store, updates, tmp_path):
    reply_file = tmp_path / "reply.json"
    reply_file.write_text(
        json.dumps({"choices": [{"message": {"content": make_scorer_reply(8)}}]})
    )
    chunks = score_update_chunks(
        store,
        updates,
        scorers.HostedModel(reply_file.as_uri(), "judge"),
        as_prompt=True,
    )
    assert_rows(chunks.select("status", "score").distinct(), [("scored", 8.0)])


def test_hosted_model_is_built_from_session_conf(spark):
    assert scorers.HostedModel.configured_in(spark) is None
    with scoped_conf(
        spark, {scorers.URL_CONF_KEY: MODEL.url, scorers.MODEL_CONF_KEY: "judge"}
    ):
        assert scorers.HostedModel.configured_in(spark) == scorers.HostedModel(
            MODEL.url, "judge"
        )
