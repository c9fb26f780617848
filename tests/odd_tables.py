"""Generate small, synthetic versions of the input tables for edge-case testing.

Values are sampled from short lists to produce many ties, duplicates, nulls, NaNs and
near-identical strings.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources.census import CENSUS, PERSON_SCHEMA
from foldwise.sources.datasets import SCHEMAS

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "a",
    "a",
    "a",
    "b",
    "b",
    "A",
    " a",
    "",
    "?",
    "it's",
    "__unknown",
    "￮",
    "\U0001f600",
]
EDGE_CASE_LINES = ["", "   ", "age,x", " age ,x", "# 1,2", "," * 14, ",", '"age",']
AUCS = [0.5, 0.5, 0.71, 0.8, 0.8, 0.8 + 1e-14, 0.9, 0.0, -0.0, None, nan, inf]
RUN_IDS = [f"{i:032x}" for i in range(40)]
ALGORITHMS = [
    "Logistic Regression",
    "Decision Tree",
    "Naive Bayes",
    "Random Forest",
    "x",
    None,
]
PARAM_NAMES = [
    "maxDepth",
    "Max Depth",
    "max_depth",
    "REGPARAM",
    "Num Trees",
    "Algorithm",
    "",
]
PARAM_VALUES = [
    "4",
    "10",
    "6",
    "3",
    "0.5",
    " 6",
    "6\n",
    "1e3",
    "-1",
    "٦",
    "1234567890",
    "",
    None,
]


class _TableGenerator(random.Random):
    def time(self) -> datetime:
        return datetime(2025, 3, 1, 23) + timedelta(hours=self.randrange(4))

    def repeated(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 5)
        return self.sample(rows, len(rows))

    def entries(self, names: list, values: list) -> list:
        sampled_names = self.sample(names, self.randint(len(names) // 2, len(names)))
        return [{"name": name, "val": self.choice(values)} for name in sampled_names]

    def person(self) -> list:
        def sample_value(is_numeric: bool) -> object:
            if self.random() < 0.02:
                rare_values = [None, f"rare {self.randrange(50)}"]
                return self.choice(
                    [None, nan, inf, -inf, -1.0, -0.0] if is_numeric else rare_values
                )
            return self.choice([0.0, 1.0, self.uniform(0, 9)] if is_numeric else TEXTS)

        return [sample_value("DOUBLE" in column) for column in PERSON_SCHEMA.split(",")]

    def census_lines(self) -> list:
        def sample_line() -> str:
            if self.random() < 0.2:
                return self.choice(EDGE_CASE_LINES)
            edge_cases = [
                "",
                " ",
                "?",
                " ? ",
                "4O",
                "1 2",
                '"7"',
                '"x, y"',
                '""',
                "a\\b",
                "é",
                "--",
            ]
            valid = ["1", " 2.5", "-3 ", "+4e1", ".5", "6."]
            fields = range(self.choice([15, 15, 15, 15, 3, 14, 16]))
            return ",".join(
                self.choice(edge_cases if self.random() < 0.1 else valid)
                for _ in fields
            )

        line_counts = {-1: 60, 0: 1, 7: 90, 2**40: 2}
        lines = [
            (file, 3 * n - 5, sample_line())
            for file, count in line_counts.items()
            for n in range(count)
        ]
        return self.sample(lines, len(lines)) + [(9, 1, ""), (9, 2, "  ")]

    def census_records(self) -> list:
        labels = [*CENSUS.classes * 10, "<=50k", " >50K", "", None]
        return [(key, *self.person(), self.choice(labels)) for key in range(-20, 280)]

    def census_arrivals(self) -> list:
        return self.repeated(
            [
                (
                    key,
                    self.randrange(25),
                    self.choice([self.time(), None]),
                    *self.person(),
                )
                for key in range(80)
            ]
        )

    def predictions(self) -> list:
        def sample_scores() -> list | None:
            score = self.choice(
                [0.0, -0.0, 1.0, 0.25, 1e-300, -2.0, 1e308, self.random()]
            )
            edge_cases = [
                None,
                [],
                [0.5],
                [0.5, None],
                [0.5, nan],
                [0.5, -inf],
                [0.1, 0.2, 0.7],
            ]
            return self.choice(edge_cases) if self.random() < 0.15 else [0.0, score]

        labels = [0.0, 1.0] * 6 + [-0.0, 2.0, None, nan]
        return self.repeated(
            [
                (
                    run_id,
                    key,
                    self.choice(labels),
                    sample_scores(),
                    sample_scores(),
                    self.time(),
                )
                for run_id in RUN_IDS[::2]
                for key in self.sample(range(200, 300), self.choice([1, 2, 5, 90]))
            ]
        )

    def runs(self) -> list:
        def maybe_omit(entries: list) -> list | None:
            return self.choice([entries] * 8 + [[], None])

        return [
            (
                run_id,
                self.choice(["default"] * 4 + ["Default", "default ", ""]),
                self.choice(ALGORITHMS),
                self.choice(["FINISHED"] * 4 + ["FAILED", "RUNNING", "finished"]),
                self.time(),
                self.choice([self.time(), None]),
                maybe_omit(
                    self.entries(["version", "Version"], ["0.0.1"] * 4 + ["", None])
                ),
                maybe_omit(self.entries(PARAM_NAMES, PARAM_VALUES)),
                maybe_omit(self.entries(["auc", "AUC"], AUCS)),
                self.choice([None, "", "shared", f"store/{run_id}"]),
            )
            for run_id in RUN_IDS[:34]
        ]

    def tracking_calls(self) -> list:
        return self.repeated(
            [
                (
                    call_id,
                    self.choice(RUN_IDS[20:]),
                    self.time(),
                    self.choice(
                        ["start", "end", "tag", "param", "metric", "metric", "Tag"]
                    ),
                    self.choice(
                        ["auc", "auc", "version", "Algorithm", "maxDepth", "", None]
                    ),
                    self.choice([None, None, "FINISHED", "FAILED", "default", ""]),
                    self.choice(AUCS),
                )
                for call_id in range(250)
            ]
        )

    def trials(self) -> list:
        def sample_result() -> tuple:
            return self.choice(AUCS), self.choice([0] * 6 + [2]), self.time()

        return self.repeated(
            [
                (
                    run_id,
                    index,
                    self.entries(PARAM_NAMES[:2], ["4", None]),
                    fold,
                    *sample_result(),
                )
                for run_id in RUN_IDS[5:]
                for index in self.sample(
                    [-1, 0, 1, 2, 6, 7, 26, 2**31 - 1], self.randint(1, 6)
                )
                for fold in (-1, 0, 1, 2, 3)
                if self.random() < 0.9
            ]
        )

    def artifact_files(self) -> list:
        paths = """model/metadata/_SUCCESS model/metadata/part model/a/b/c model/a/.crc model/_tmp/x
            model Model/x models/x /rooted //twice a//b trailing/ 100%/é* a_b/c.d""".split() + [
            ""
        ]
        return [
            (run_id, path, self.choice([None, 0, 7, 2**40]), self.time())
            for run_id in RUN_IDS[3:]
            for path in self.sample(paths, self.randint(1, 9))
        ]

    def model_weights(self) -> list:
        columns = [None, "occupation", *CENSUS.features]

        def sample_weight() -> float:
            return (
                self.choice([-inf, nan])
                if self.random() < 0.02
                else self.uniform(-1, 1)
            )

        terms = [
            (
                run_id,
                self.choice(columns),
                self.choice([*TEXTS, None]),
                sample_weight(),
                sample_weight(),
            )
            for run_id in RUN_IDS[:8]
            for _ in range(self.choice([1, 40]))
        ]
        return [(term_id, *term) for term_id, term in enumerate(terms)]

    def model_nodes(self) -> list:
        return [
            (
                run_id,
                tree_no,
                node_no,
                self.choice([None, "occupation", *CENSUS.features]),
                self.choice([0.0, 1.0, 4.0, -inf, nan, None]),
                self.choice([*TEXTS, None]),
                self.randrange(3),
                self.randrange(3),
            )
            for run_id in RUN_IDS[6:14]
            for tree_no in range(self.randint(1, 3))
            for node_no in range(20)
            if self.random() < 0.8
        ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all tables to ``folder`` as Parquet and return its path for use as a ``data_dir``."""
    generator = _TableGenerator(seed)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in getattr(generator, name)()
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
