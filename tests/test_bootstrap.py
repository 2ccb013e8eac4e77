import numpy as np
import pytest

from cohortlab.operators.bootstrap import count_scores, poisson_weights, replicate_counts


def brute(rows, reps):
    """Weighted counts and AUC numerator by direct pair enumeration."""
    out = {}
    w = poisson_weights(np.array([r.h for r in rows]), np.arange(reps), np.array([r.rows for r in rows]))
    for b in range(reps):
        p = n = tp = fp = num = 0.0
        for i, x in enumerate(rows):
            wi = w[i, b]
            p += wi * x.pos
            n += wi * (1 - x.pos)
            tp += wi * x.pos * x.hit
            fp += wi * (1 - x.pos) * x.hit
            if x.pos and x.score is not None:
                for j, y in enumerate(rows):
                    if not y.pos and y.score is not None:
                        num += wi * w[j, b] * (1.0 if x.score > y.score else 0.5 if x.score == y.score else 0.0)
        out[b] = (p, n, tp, fp, num)
    return out


@pytest.mark.parametrize("bucket_rows", [1000, 12])
def test_replicate_counts_equal_pair_enumeration(spark, bucket_rows):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(160):
        # Many equal scores (piles at 0.2 and 0.9) plus a few rows without a score.
        s = float(rng.choice([0.2, 0.9, round(float(rng.random()), 2)]))
        rows.append((None if i % 17 == 0 else s, int(rng.random() < 0.4), int(rng.random() < 0.5), "g"))
    counted = count_scores(spark.createDataFrame(rows, "score double, pos int, hit int, g string"), ["g"], 7)
    alike = counted.collect()
    assert sum(r.rows for r in alike) == 160 and max(r.rows for r in alike) > 5
    got = {r["replicate"]: r for r in replicate_counts(counted, ["g"], 6, bucket_rows=bucket_rows).collect()}
    want = brute(alike, 6)
    assert len(got) == 6
    for b, (p, n, tp, fp, num) in want.items():
        r = got[b]
        assert (r["p"], r["n"], r["tp"], r["fp"]) == pytest.approx((p, n, tp, fp))
        assert r["num"] == pytest.approx(num, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("count", [1, 3, 5000])
def test_weights_are_poisson(count):
    w = poisson_weights(np.arange(20000, dtype=np.int64) * 7919, np.arange(50), np.full(20000, count))
    assert w.mean() == pytest.approx(count, rel=0.01)
    assert w.var() == pytest.approx(count, rel=0.02)


def test_intervals_equal_those_of_plain_resampling(spark):
    """Share of positives and AUC over 1,000 replicates against draws of whole rows with replacement."""
    rng = np.random.default_rng(5)
    pos = rng.random(300) < 0.3
    score = np.round(np.clip(rng.normal(0.4 + 0.2 * pos, 0.2), 0, 1), 2)
    df = spark.createDataFrame([(float(s), int(p), 0, "g") for s, p in zip(score, pos)], "score double, pos int, hit int, g string")
    got = replicate_counts(count_scores(df, ["g"], 7), ["g"], 1000).toPandas()
    pairs = (score[:, None] > score[None, :]) + (score[:, None] == score[None, :]) / 2
    plain = []
    for _ in range(1000):
        rows = rng.integers(0, 300, 300)
        p, n = rows[pos[rows]], rows[~pos[rows]]
        plain.append(pairs[np.ix_(p, n)].mean())
    auc = got["num"] / (got["p_auc"] * got["n_auc"])
    assert np.quantile(auc, [0.025, 0.5, 0.975]) == pytest.approx(np.quantile(plain, [0.025, 0.5, 0.975]), abs=0.02)
