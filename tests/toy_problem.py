"""Small, learnable synthetic dataset for tests, with the empty string as one of its categories."""

import random

from foldwise.frames import local_frame
from foldwise.spec import FeatureSpec

SCHEMA = "id BIGINT, y STRING, u DOUBLE, v DOUBLE, colour STRING, shape STRING"
SPEC = FeatureSpec(
    "y", ("u", "v"), ("colour", "shape"), "id", ("no", "yes"), non_negative=True
)

INVALID_ROWS = [
    (-1, None, 1.0, 1.0, "red", "box"),
    (-2, "maybe", 1.0, 1.0, "red", "box"),
    (-3, "yes", float("nan"), 1.0, "red", "box"),
    (-4, "yes", 1.0, -1.0, "red", "box"),
    (-5, "no", 1.0, 1.0, None, "box"),
]


def make_toy_rows(ids):
    rows = []
    for row_id in ids:
        rng = random.Random(row_id)
        u, v = rng.uniform(0, 4), float(rng.randrange(6))
        colour = rng.choice(["red", "red", "blue", "", "it's"])
        shape = rng.choice(["box", "ball"])
        signal = u - 0.4 * v + 2 * (colour == "") - (shape == "box") + rng.gauss(0, 1)
        rows.append((row_id, "yes" if signal > 1.5 else "no", u, v, colour, shape))
    return rows


def make_toy_df(spark, ids=range(400), extra=()):
    return local_frame(spark, [*make_toy_rows(ids), *extra], SCHEMA)
