"""Brute-force reference implementations of the library's Spark operators."""

import hashlib
import math
import statistics

import numpy as np


def is_safe(key):
    return key is not None and all(
        part and part[0] not in "._" for part in key.split("/")
    )


def land_sequentially(requests, zone, source_files):
    """Process ``(request_id, source_uri, object_key)`` requests in order and return the report and final zone."""
    zone, report = dict(zone), []
    for request_id, source_uri, key in sorted(requests, key=lambda request: request[0]):
        if not is_safe(key):
            report.append((request_id, "rejected", None, None))
        elif key in zone or source_uri in source_files:
            status = "skipped" if key in zone else "landed"
            content = zone.setdefault(key, source_files.get(source_uri))
            report.append(
                (request_id, status, len(content), hashlib.sha256(content).hexdigest())
            )
        else:
            report.append((request_id, "failed", None, None))
    return report, zone


def overlap_groups(item_sets):
    neighbours = {
        key: {
            other
            for other in item_sets
            if other != key and item_sets[key] & item_sets[other]
        }
        for key in item_sets
    }
    for key in item_sets:
        component, frontier = {key}, {key}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier))
            - component
        ):
            component |= frontier
        yield key, min(component), len(component), len(neighbours[key])


def ks_distance(sample_a, sample_b):
    sample_a, sample_b = np.sort(sample_a), np.sort(sample_b)
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def clip(values, max_passes=20):
    """Apply iterative 4-sigma clipping and return the pass count, bounds, inlier count and outlier count."""
    finite = [value for value in values if value is not None and math.isfinite(value)]
    inliers, passes, lower, upper = finite, 0, None, None
    while inliers and passes < max_passes:
        mean = statistics.mean(inliers)
        stddev = statistics.pstdev(inliers)
        lower, upper, passes = mean - 4 * stddev, mean + 4 * stddev, passes + 1
        previous_count, inliers = len(inliers), [
            value for value in inliers if lower <= value <= upper
        ]
        if len(inliers) == previous_count:
            break
    return passes, lower, upper, len(inliers), len(finite) - len(inliers)
