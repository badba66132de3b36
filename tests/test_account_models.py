import numpy as np
import pandas as pd

from questframe.jobs.lapse_scoring import score_accounts
from questframe.spatial.feature_dbscan import feature_dbscan
from tests.helpers import collect_tuples


def test_high_dimensional_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.rint(rng.normal(size=(1500, 6)) * 3 + 25 * rng.integers(0, 3, (1500, 1)))
    x[:12] = 500
    is_neighbour = np.square(x[:, None] - x).sum(axis=2) <= 25
    is_core = is_neighbour.sum(axis=1) >= 10
    labels = np.arange(1500)
    for _ in range(40):
        labels = np.where(is_neighbour & is_core, labels, 1500).min(axis=1)
    roles = np.where(is_core, "core", np.where(labels < 1500, "border", "noise"))
    expected = list(
        zip(
            range(1500),
            is_neighbour.sum(axis=1),
            roles,
            np.where(labels < 1500, labels, -1),
        )
    )

    df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abcdef")).assign(key=np.arange(1500))
    )
    assert collect_tuples(feature_dbscan(df, "key", list("abcdef"))) == expected
    assert set(roles) == {"core", "border", "noise"}
