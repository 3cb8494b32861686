"""Misspelled entity names, against a plain comparison of every run of words with every term."""

import random

from newsdesk.operators import log as LOG
from newsdesk.operators import misspellings as MS
from newsdesk.plans.articles import watchlist_misspellings
from newsdesk.sources.tables import SCHEMAS, read_table
from tests.conftest import tables


def words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c.isalnum():
            word += c
        elif word:
            out.append(word.lower())
            word = ""
    return out


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(texts, watchlist):
    cache, out = {}, set()
    for key, *parts in texts:
        cut = [words(p) for p in parts]
        for entity, names in watchlist:
            best = None
            for term in filter(None, map(words, names)):
                joined = " ".join(term)
                allowed = 2 if len(joined) >= 9 else 1 if len(joined) >= 5 else 0
                for run in {" ".join(w[i : i + len(term)]) for w in cut for i in range(len(w) - len(term) + 1)}:
                    if abs(len(run) - len(joined)) <= allowed:
                        d = cache.setdefault((run, joined), distance(run, joined))
                        if d <= allowed:
                            best = min(best or (d, run), (d, run))
            if best and best[0]:
                out.add((key, entity, *best))
    return out


def entity(number, name, aliases, active=True):
    return (number, name, aliases, "company", active, None)


def test_edits_of_random_names(spark):
    # Names and texts are made up for the test.
    pick = random.Random(5)
    names = ["Lumière Bank", "Nordwind", "Acme", "Harbour and Sons Ltd", "ÅÄÖ-Trust", "aaaaaaaaaa", "Orbit 9 Holdings"]

    def spoil(name):
        for _ in range(pick.randrange(4)):
            at, letter = pick.randrange(len(name)), pick.choice("aeé 🙂x")
            name = name[:at] + pick.choice([letter, letter + name[at], ""]) + name[at + 1 :]
        return name

    texts = [(i, spoil(pick.choice(names)), f"Shares of {spoil(pick.choice(names))}, once {spoil(pick.choice(names)).upper()}.") for i in range(400)]
    texts += [(400, None, None), (401, "", "Nordwnd"), (402, "Nordwind", "Nordwnd"), (403, "nordwnd nordwid", None), (404, "Acne", "")]
    watchlist = [entity(i, n, None) for i, n in enumerate(names)] + [entity(20, "$$", ["Nordwind AG", None, ""]), entity(21, "Nordwind", [], False)]
    got = MS.misspelled_mentions(
        spark.createDataFrame(texts, "msg_offset long, title string, content string"), spark.createDataFrame(watchlist, SCHEMAS["watchlist"])
    )
    expected = plain(texts, [(w[0], [w[1], *(w[2] or [])]) for w in watchlist if w[4]])
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 100
    assert (401, 1, 1, "nordwnd") in expected and (403, 1, 1, "nordwid") in expected and not any(e[0] in (402, 404) for e in expected)


def test_stored_log(spark):
    folder = tables("sf0.001")
    texts = LOG.decode(read_table(spark, folder, "topic_messages"), ("title", "content")).select("msg_offset", "title", "content").collect()
    watchlist = [(w.entity_id, [w.entity_name, *(w.aliases or [])]) for w in read_table(spark, folder, "watchlist").filter("active").collect()]
    assert {tuple(r) for r in watchlist_misspellings(spark, folder).collect()} == plain(texts, watchlist)


def test_empty_watchlist(spark):
    texts = spark.createDataFrame([(1, "a", "b")], "msg_offset long, title string, content string")
    assert MS.misspelled_mentions(texts, spark.createDataFrame([], SCHEMAS["watchlist"])).collect() == []
