import numpy as np
import pytest

from newsdesk.llm import embeddings


def groups(x, threshold=0.95):
    """Links and smallest reachable row of each row, from all pairs."""
    x = x / np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    while True:
        new = np.minimum(label, np.where(near, label[None, :], len(x)).min(axis=1))
        if (new == label).all():
            return near.sum(axis=1), label
        label = new


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in rows], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("block", [1024, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 64))
    x = np.concatenate([c + rng.standard_normal((n, 64)) * rng.choice([0.05, 0.2, 0.25]) for c, n in zip(centres, rng.integers(1, 12, 150))])
    x = np.concatenate([x, x[:20], x[5:6].repeat(40, axis=0), centres[:1] + 0.1 * rng.standard_normal((80, 64))]).astype(np.float32).astype(float)
    links, label = groups(x)
    got = {r.vec_id: r for r in embeddings.group_near_vectors(frame(spark, enumerate(x))).collect()}
    assert len(got) == len(x)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([got[i].component_id == label[i] and got[i].kept == (label[i] == i) for i in range(len(x))]) > 0.99


def test_odd_vectors(spark):
    v = np.random.default_rng(1).standard_normal(16)
    nan, inf = float("nan"), float("inf")
    rows = [(0, None), (1, []), (2, [0] * 16), (3, [*v[:15], None]), (4, [*v[:15], nan]), (5, [*v[:15], inf]), (6, v), (7, 2 * v), (8, -v), (9, [1]), (10, [3]), (11, 3 * v)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.group_near_vectors(frame(spark, rows)).collect()}
    assert got == {i: (0, i, True) for i in (0, 1, 2, 3, 4, 5, 8)} | {6: (2, 6, True), 7: (2, 6, False), 11: (2, 6, False), 9: (1, 9, True), 10: (1, 9, False)}
    assert embeddings.group_near_vectors(frame(spark, [])).collect() == []


def test_estimates_are_unbiased():
    rng = np.random.default_rng(2)
    errors = []
    turns = embeddings.rotations(64)
    half = len(turns) // 2
    for _ in range(400):
        a = rng.standard_normal(64)
        b = a + 0.3 * rng.standard_normal(64)
        a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
        codes = []
        for v, own in ((a, turns[:half]), (b, turns[half:])):
            turned = own @ v
            code = np.einsum("rd,rde->e", np.sign(turned), own) / (half * 8)
            codes.append(code / (np.abs(turned).sum(axis=1) / 8).mean())
        errors.append(codes[0] @ codes[1] - a @ b)
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.04
