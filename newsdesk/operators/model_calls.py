"""Live model calls for requests that have no recorded reply.

Requests are rows (task, input_sha256, messages) as built by the prompt operators and
filtered by reply_cache_misses. They are sent through a client made on each executor by a
user-supplied, picklable factory returning a `messages -> str` callable. Each partition
creates one client and runs up to `concurrency` requests at a time. A call that raises, takes
longer than its time limit or returns no text is tried again a few times; then its row has
`error` set and no reply, so one failure affects only its own value.

Calls happen at least once: a retried task repeats its calls, and every action on the
returned DataFrame would call again. Write the result to the reply store once
(`store_replies`) and read it from there.
"""

from __future__ import annotations

import os
import queue
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame

REPLY_SCHEMA = (
    "request_id long, task string, model string, input_sha256 string, reply string, error string, replied_at timestamp"
)


def _request_id() -> int:
    return int.from_bytes(os.urandom(8), "big") >> 1


def within(seconds: float, call: Callable, *args):
    """Result of a call, or TimeoutError when it takes longer.

    Python can't stop a thread: a call that is given up keeps its thread until it returns, so
    a client should have a time limit of its own for its connection too.
    """
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def run():
        try:
            answers.put((call(*args), None))
        except Exception as e:
            answers.put((None, e))

    threading.Thread(target=run, daemon=True).start()
    try:
        value, error = answers.get(timeout=seconds)
    except queue.Empty:
        raise TimeoutError(f"no answer within {seconds:g} s") from None
    if error is not None:
        raise error
    return value


def call_model(
    requests: DataFrame, client_factory, model: str, concurrency: int = 4, time_limit: float = 60.0, attempts: int = 3, pause: float = 0.5
) -> DataFrame:
    """Replies of a live model, one row per request, in the recorded-reply layout.

    Each attempt may take time_limit seconds. The pause before the next one, in seconds,
    doubles every time.
    """

    def run(batches):
        import pandas as pd

        client = client_factory()

        def one(messages):
            chat, error = [{"role": m["role"], "content": m["content"]} for m in messages], None
            for attempt in range(attempts):
                if attempt:
                    time.sleep(pause * 2 ** (attempt - 1))
                try:
                    reply = within(time_limit, client, chat)
                    if isinstance(reply, str):
                        return reply, None
                    error = f"TypeError: the reply is {type(reply).__name__}, not text"
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
            return None, error

        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["messages"]))
                now = datetime.now(timezone.utc)
                yield pd.DataFrame(
                    {
                        "request_id": [_request_id() for _ in results],
                        "task": pdf["task"].values,
                        "model": model,
                        "input_sha256": pdf["input_sha256"].values,
                        "reply": [r for r, _ in results],
                        "error": [e for _, e in results],
                        "replied_at": pd.Series([now] * len(results), dtype="datetime64[us, UTC]"),
                    }
                )

    return requests.select("task", "input_sha256", "messages").mapInPandas(run, REPLY_SCHEMA)


def store_replies(replies: DataFrame, path: str) -> DataFrame:
    """Append new replies to a reply store folder once and return what was stored."""
    spark = replies.sparkSession
    replies.write.mode("append").parquet(path)
    return spark.read.schema(REPLY_SCHEMA).parquet(path)


def missing_requests(requests: DataFrame, misses: DataFrame) -> DataFrame:
    """The requests (task, input_sha256, messages) whose (task, input hash) is a cache miss."""
    return requests.join(misses.select("task", "input_sha256"), ["task", "input_sha256"], "left_semi")
