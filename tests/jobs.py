"""Look up a job of the library by its name."""

from newsdesk.plans import articles, enrichment, feeds, messages, operations, review, streams, tables, triage, unanswered

MODULES = (messages, enrichment, feeds, triage, tables, streams, articles, operations, review, unanswered)


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)
