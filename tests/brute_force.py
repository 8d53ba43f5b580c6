"""Single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import contextlib
import csv
import io
import itertools
import math
import re

import numpy as np

from maltmatch.plans.inputs_sql import REVIEWS_CTE
from maltmatch.sources.dataset import REVIEW_COLUMNS
from tests.helpers import run_sql, load_factor_table


def read_reviews(content: bytes) -> list[tuple]:
    """``(record_no, beer_id, beer_name, profile_name, *scores)`` per usable record of a file."""
    stream = io.StringIO(content.decode("latin-1"), newline="")
    header, *records = [record for record in csv.reader(stream) if record] or [[]]
    if not set(REVIEW_COLUMNS) <= set(header):
        return []
    rows = []
    for record_no, record in enumerate(records, 1):
        if len(record) != len(header):
            continue
        beer_id, beer_name, profile, *raw_scores = (
            record[header.index(column)] for column in REVIEW_COLUMNS
        )
        try:
            scores = [float(raw_score) for raw_score in raw_scores]
        except ValueError:
            continue
        if (
            profile
            and re.fullmatch(r"-?\d+", beer_id)
            and all(map(math.isfinite, scores))
        ):
            rows.append((record_no, int(beer_id), beer_name or None, profile, *scores))
    return rows


def split_csv_records(lines: list[str]) -> list[str]:
    """Return non-blank CSV records, falling back to a single line when strict parsing fails."""
    records, start = [], 0
    while start < len(lines):
        reader = csv.reader([f"{line}\n" for line in lines[start:]], strict=True)
        line_count = 1
        with contextlib.suppress(csv.Error):
            next(reader)
            line_count = reader.line_num
        records.append("\n".join(lines[start : start + line_count]))
        start += line_count
    return [record for record in records if record]


def apply_online_updates(data_dir: str) -> list[tuple]:
    """Apply one SGD step per review in order; return ``(profile_name, n_updates, bias, *factors)``."""
    profiles, beers = (
        load_factor_table(data_dir, name) for name in ("user_factors", "beer_factors")
    )
    reviews = run_sql(
        data_dir, f"WITH {REVIEWS_CTE} FROM rated_reviews WHERE rating > 0 ORDER BY seq"
    )
    update_counts = {}
    for review in reviews.to_pylist():
        name, beer = review["profile_name"], beers.get(review["beer_id"])
        if beer is not None:
            params = profiles.get(name, np.zeros(7))
            features = np.array([1, *beer[1:]])
            error = review["rating"] - 3.25 - beer[0] - params @ features
            profiles[name] = params + 0.02 * (error * features - 0.01 * params)
            update_counts[name] = update_counts.get(name, 0) + 1
    return [(name, count, *profiles[name]) for name, count in update_counts.items()]


def solve_ridge(
    features: np.ndarray, targets: np.ndarray, penalty: float, prior: float = 0.0
):
    """Solve ridge regression as augmented least squares, shrinking coefficients toward ``prior``."""
    regularizer = math.sqrt(penalty) * np.eye(features.shape[1])
    rhs = np.concatenate([targets, regularizer.sum(axis=1) * prior])
    return np.linalg.lstsq(np.vstack([features, regularizer]), rhs)[0]


def descend(
    params: dict, samples: list[tuple], learning_rate: float = 0.02, reg: float = 0.01
) -> None:
    """Run one SGD epoch over ``(profile, beer, centred rating)``, updating ``params`` in place."""
    for profile, beer, target in samples:
        p, q = params[profile], params[beer]
        error = target - p[0] - q[0] - p[1:] @ q[1:]
        p += learning_rate * (error * np.array([1, *q[1:]]) - reg * p)
        q += learning_rate * (error * np.array([1, *p[1:]]) - reg * q)


def run_sgd_in_waves(params: dict, samples: list[tuple], n_waves: int) -> None:
    """Run one SGD epoch in mini-batches (waves), updating ``params`` in place.

    Updates within a wave are computed independently, and each is damped by the other updates
    to the same key.
    """
    bounds = [wave * len(samples) // n_waves for wave in range(n_waves + 1)]
    for start, stop in itertools.pairwise(bounds):
        updates_by_key = {}
        for profile, beer, target in samples[start:stop]:
            updated_params = {key: params[key].copy() for key in (profile, beer)}
            descend(updated_params, [(profile, beer, target)])
            for key, other_key in itertools.permutations(updated_params):
                curvature = np.full(
                    len(params[key]), params[other_key][1:] @ params[other_key][1:]
                )
                curvature[0] = 1
                decay = 0.02 * (curvature + 0.01)
                updates_by_key.setdefault(key, []).append(
                    (updated_params[key] - params[key], decay)
                )
        for key, updates in updates_by_key.items():
            total_decay = sum(decay for _, decay in updates)
            for delta, decay in updates:
                other_decay = total_decay - decay
                params[key] += delta * (
                    -np.expm1(-other_decay) / other_decay if len(updates) > 1 else 1
                )
