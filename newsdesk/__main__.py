"""Command line: run one job over a folder of tables.

    python -m newsdesk --list
    python -m newsdesk <job> <tables_dir> [<output_dir>]
"""

from __future__ import annotations

import inspect
import sys

from newsdesk.plans import articles, enrichment, feeds, messages, operations, review, streams, tables, triage, unanswered

MODULES = (messages, enrichment, feeds, triage, tables, streams, articles, operations, review, unanswered)


def jobs() -> dict:
    """Public functions of the job modules that need no more than (spark, tables_dir)."""
    out = {}
    for m in MODULES:
        for name, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(f).parameters
            needed = [p.name for p in params.values() if p.default is p.empty]
            if needed == ["spark", "tables_dir"]:
                out[name] = f
    return out


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        for name, f in sorted(jobs().items()):
            print(f"{name:32s} {(f.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from newsdesk.session import build_session

    name, tables_dir = argv[0], argv[1]
    spark = build_session()
    df = jobs()[name](spark, tables_dir)
    if len(argv) > 2:
        df.write.parquet(argv[2])
    else:
        df.show(50, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
