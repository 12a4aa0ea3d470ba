"""Links between vectors against a comparison of all pairs."""

import numpy as np

from starcube.llm.vectors import link_vectors


def test_same_as_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            v = (centre + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])).astype(np.float32).tolist()
            rows.append((len(rows), v, int(group % 3)))
    dense = rng.normal(size=16)
    rows += [(1000 + i, (dense + rng.normal(size=16) * 0.01).astype(np.float32).tolist(), 5) for i in range(700)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    odd_rows = [(3000 + i, v, 0) for i, v in enumerate(odd)] + [(3100, rows[0][1], None), (3101, rows[0][1], 9), (3102, rows[0][1][:8], 0)]
    frame = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>, label int").repartition(4)
    got = {r.vec_id: r for r in link_vectors(frame).collect()}
    assert len(got) == len(rows) + len(odd_rows)
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    component = np.arange(len(rows))
    for _ in range(10):
        component = np.array([component[n].min() for n in near])
    ids = [r[0] for r in rows]
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in ids] == [ids[c] for c in component]
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd_rows)
    assert link_vectors(frame.limit(0)).count() == 0


def test_dense_group_over_many_partitions(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(size=8) * 0.01).astype(np.float32).tolist(), 1) for i in range(1100)]
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r.n_links, r.component_id) for r in got} == {(len(rows) - 1, 0)} and len(got) == len(rows)
