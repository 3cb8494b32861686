"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each file is named after the job it describes and reads the stored tables as views of
the same names. Shared fragments are written once and substituted on load: {ws} is the
set of white space characters stripped around text, {decoded} a CTE 'decoded' of the
message log with the five article fields, {latest} a CTE 'latest' holding the chosen
reply per (task, input_sha256), and {iso} the regex of readable publication times.
"""

from __future__ import annotations

from importlib import resources

from newsdesk.functions.text import WHITESPACE

WS = "(" + "||".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

DECODED = """decoded AS (
  SELECT t.*, o->>'$.title' AS title, o->>'$.content' AS content, o->>'$.url' AS url,
         o->>'$.published_at' AS published_at, o->>'$.category' AS category, o AS payload
  FROM (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
        FROM (SELECT *, CASE WHEN json_valid(s) THEN s END AS j
              FROM (SELECT *, try(decode(value)) AS s FROM topic_messages))) t
)"""

LATEST = """latest AS (
  SELECT task, input_sha256, request_id, reply, error, attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY task, input_sha256 ORDER BY replied_at DESC, request_id DESC) AS rn,
              count(*) OVER (PARTITION BY task, input_sha256) AS attempts
    FROM model_replies) WHERE rn = 1
)"""

ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})'"


def load(name: str) -> str:
    """The reference SQL of a job, with shared fragments filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{ws}", WS).replace("{decoded}", DECODED).replace("{latest}", LATEST).replace("{iso}", ISO)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
