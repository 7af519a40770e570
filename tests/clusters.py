"""NumPy helpers for validating clustering results."""

import numpy as np

from tests.support import run_sql


def matrix(query, data_dir):
    return np.array(run_sql(query, data_dir).column(0).to_pylist(), dtype=float)


def squared_distances(points, centres):
    return np.stack(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=1
    )


def get_converged_labels(points, centres):
    """Assert that the centres are a local optimum and return each point's nearest centre index."""
    distances = squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    assert set(labels) == set(range(len(centres)))
    clusters = [points[labels == cluster_id] for cluster_id in range(len(centres))]
    within_cluster_sse = sum(
        np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters
    )
    assert within_cluster_sse >= 0.99 * distances.min(axis=1).sum()
    return labels


def extract_centres(rows):
    """Return the distinct centres ordered by cluster ID. An ID with two centres appears twice."""
    return [
        list(centre)
        for _, centre in sorted({(r.prediction, tuple(r.centre)) for r in rows})
    ]
