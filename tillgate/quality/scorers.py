"""Built-in scorers: a hosted language model client and an offline scorer."""

from __future__ import annotations

import json
import os
import re
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tillgate.datasets import PURCHASED_AT
from tillgate.quality.rules import MAX_SCORE
from tillgate.quality.verdicts import ISSUES_KEY, SCORE_KEY

URL_CONF_KEY = "spark.tillgate.scorer.url"
MODEL_CONF_KEY = "spark.tillgate.scorer.model"
API_KEY_ENV_VAR = "TILLGATE_SCORER_KEY"

_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)
_SHOP_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", re.ASCII
)


@dataclass(frozen=True)
class HostedModel:
    """Calls a language model through a chat-completions endpoint at temperature 0.

    The API key is read from the executor's environment at call time to keep it out of query plans and event logs.
    """

    url: str
    model: str
    key_variable: str = API_KEY_ENV_VAR
    timeout_seconds: float = 60
    retries: int = 3
    first_pause_seconds: float = 1

    @classmethod
    def configured_in(cls, spark: SparkSession) -> HostedModel | None:
        """Create a client from the session config, or return None if no URL is set."""
        url = spark.conf.get(URL_CONF_KEY, None)
        return cls(url, spark.conf.get(MODEL_CONF_KEY)) if url else None

    def __call__(self, prompt: str) -> str:
        for attempt in range(self.retries):
            try:
                return self._ask(prompt)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str:
        body = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def purchase_time_scorer(request: str) -> str:
    """Score orders by the fraction with a valid purchase timestamp. Raise if any ``order_id`` is null."""
    orders = _extract_sample(request)
    if any(order["order_id"] is None for order in orders):
        raise ValueError("A row has no order_id.")
    valid_count = sum(_is_shop_timestamp(order[PURCHASED_AT]) for order in orders)
    return _answer(
        valid_count,
        len(orders),
        ["Unreadable purchase times"] if valid_count < len(orders) else [],
    )


def _extract_sample(request: str) -> list[dict]:
    """Parse the rows from a standalone JSON sample or from the last line of a prompt."""
    return json.loads(request.rpartition("\n")[2])


def _answer(valid_count: int, total_count: int, issues: list[str]) -> str:
    score = (
        {SCORE_KEY: max(1, MAX_SCORE * valid_count // total_count)}
        if total_count
        else {}
    )
    return f"```json\n{json.dumps({**score, ISSUES_KEY: issues})}\n```"


def _is_shop_timestamp(text: str | None) -> bool:
    try:
        return bool(
            text
            and _SHOP_TIMESTAMP_PATTERN.fullmatch(text)
            and datetime.fromisoformat(text)
        )
    except ValueError:
        return False
