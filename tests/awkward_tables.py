"""Small synthetic test tables in which nearly every row is an edge case."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from starsieve.schema import FEATURES, FLAGS
from tests.helpers import copy_with_replaced_tables

START_TIME = datetime(2026, 3, 1, 22, tzinfo=UTC)

EDGE_CASE_NUMBERS = [
    *(None, "", " ", "nan", "NaN", "True", "1e", "."),
    *("1.0d", "2f", "1,5", "0x10", "0x1p3", "1_000"),
    *(
        "inf",
        "-Infinity",
        "+INF",
        " 1.5\t",
        "\n2\x0b",
        "5.",
        ".5",
        "+1.5E-3",
        "1e999",
        "-0",
        "--1",
    ),
    *("\u00a01", "\u0661\u0662", "1 2", "\x011", "infinit"),
]
DISPOSITIONS = [
    *(
        "CONFIRMED",
        " confirmed\t",
        "\u00a0Candidate\u2003",
        "pc",
        "PC\n",
        "CANDIDATE",
        "KP",
        "KOI",
    ),
    *("FALSE POSITIVE", "false positive", "FP", "FA", "Refuted"),
    *("FALSE  POSITIVE", "APC", "", None),
]
IDS = [
    None,
    "nan",
    "",
    " 7",
    "7",
    "7 ",
    "é",
    "e\u0301",
    'a,"b"',
    "#1",
    *map(str, range(100, 130)),
]
FORM_INPUT_TEXTS = [
    *(
        None,
        "",
        "abc",
        "3.5abc",
        "1,5",
        "2e",
        "2e1x",
        "inf",
        "-0",
        " \t7.1",
        "\u00a012",
        "+.5.5",
    ),
    *(
        "Infinity",
        "-Infinityx",
        "infinity",
        "1e999",
        "0x10",
        "- 1",
        "1",
        "0",
        "10",
        "5",
        "20",
    ),
]
MODEL_NAMES = ["stacking", "lightgbm", "adaboost", "random_forest"]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '"text"',
        "5",
        "{}",
        '{"features":',
        '{"features":{}} x',
    ),
    *(
        '{"features":{}}{}',
        "{'features':{}}",
        '{"features":{},}',
        '\ufeff{"features":{}}',
    ),
    *(
        '{"features":{"snr":NaN}}',
        '{"features":{"snr":Infinity}}',
        '{"features":{"snr":01}}',
    ),
    *(
        '{"features":null,"data":null}',
        '{"features":[],"data":{}}',
        '{"data":[{},1],"features":1}',
    ),
    '{"features":{"snr":null},"data":[{"snr":[1]}]}',
    '{"features":{"x":"true"},"data":[{"x":{}}]}',
    *(
        '{"features":{"snr":"nan"},"data":[{"snr":"1_0"}]}',
        '{"features":{"a":"x"},"model_name":3}',
    ),
    '{"features":{"snr":"n/a","snr":12},"data":[{"mes":1,"mes":9,"snr":11}]}',
    '{"features":1,"data":1,"features":{},"data":[{},{}],"model_name":0,"model_name":"adaboost"}',
    ' {"features":{},"data":[],"model_name":null}\n',
    '{"features":{},"data":[],"other":{"features":null}}',
    '{"features":{"snr":1e999},"data":[{"ror":"-inf"},{"snr":" +INFINITY "},{"snr":true}]}',
    '{"features":{"fpflag_nt":"inf","fpflag_ss":"-inf","mes":6}}',
    '{"data":[{"fpflag_nt":-1,"fpflag_ec":1}]}',
    '{"features":{"\\u0073nr":7,"":3,"SNR":-7,"é":7},"data":[{"\\ud83d\\ude00":2,"\\uffee":-2}]}',
    *(
        '{"features":{},"data":[]}]',
        '{"features":{},"data":[]},{}',
        '{"features":{},"data":[]},"',
    ),
    '{"features":{"b":"1.0d","a":"0x10","snr":"5.","c":"yes"}}',
    '{"data":[{},{"z":"","y":"1f"},{"a":[]}]}',
    '{"features":{"snr":"\\u000b.5e1\\f","\\\\ud800":1E+2}}',
    '{"data":[{"snr":0.30000000000000004441}]}',
    '{"features":"{}","data":["{}"]}',
    '{"features":{},"data":[],"model_name":true}',
    '{"features":{},"data":[],"deep":' + "[" * 900 + "]" * 900 + "}",
    '{"features":{"a":0,"b":-0.0},"data":[{"teq_k":123456789012345678901234567890123456789012}]}',
]
EDGE_CASE_LINES = [
    *('"never closed', '"closed"x', '"a" ', '"a""', '"""'),
    *('a"b', '""', '""""', '"a"#note "', "a#b"),
    *(
        ' "a"',
        '"#,;|\t"',
        "\t",
        "\\",
        '"\\"',
        "x\u2028y",
        '"\u0085"',
        "  # comment",
        "",
        "   ",
    ),
]


def _catalog(
    rng: random.Random, columns: list[str], disposition_col: str, depths: tuple
) -> list[dict]:
    rows = []
    for row_no in rng.sample(range(-5, 500), 90):
        row = {
            name: (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.12
                else f"{rng.uniform(0, 30):.2f}"
            )
            for name in columns
        }
        row |= {
            "row_no": row_no,
            columns[1]: rng.choice(IDS),
            disposition_col: rng.choice(DISPOSITIONS),
        }
        row |= {
            columns[-1]: rng.choice([None, " \t", ""]),
            columns[-2]: rng.choice(["0.1", None]),
        }
        rows.append(
            row
            | dict.fromkeys(
                ("koi_depth", "pl_trandep"), depths[len(rows) % len(depths)]
            )
        )
    return rows


def _generate_export_lines(rng: random.Random) -> list[dict]:
    headers = {
        "KEPLER": [
            "kepid",
            "kepoi_name",
            "koi_disposition",
            "koi_pdisposition",
            "koi_depth",
        ],
        "K2": [
            "pl_name",
            "hostname",
            "disposition",
            "pl_trandep",
            "pl_trandur",
            "pl_trandurh",
        ],
        "TESS": [
            "toi",
            "tid",
            "tfopwg_disp",
            "pl_trandep",
            "pl_ratdor",
            "pl_tranmid",
            "pl_orbper",
        ],
    }
    extra_columns = [
        "koi_time0bk",
        "Vetted",
        "fpflag_vet",
        "tran_time",
        "my TFOPWG",
        "x_err",
        "ré",
        " ra",
    ]
    depth_cases = [
        ("0.1", "0.3"),
        ("0.1", "0.31"),
        ("5", "15", "inf"),
        ("1", "101", "-4"),
        ("n/a",),
    ]
    rows = []
    for file_id in range(1, 31):
        mission, delimiter = rng.choice(list(headers)), rng.choice(",\t;|")
        columns = [
            name for name in headers[mission] if rng.random() < 0.85
        ] + rng.sample(extra_columns, 2)
        rng.shuffle(columns)
        file_depths = rng.choice(depth_cases)

        def format_field(text: str | None, delimiter: str = delimiter) -> str:
            text = (text or "").replace("\n", "")
            if rng.random() < 0.2 or set(text) & {delimiter, '"', "#"}:
                return '"' + text.replace('"', '""') + '"'
            return text

        lines = rng.sample(["# a, b; c; d", "", "  ", " #"], rng.randrange(1, 4))
        if file_id % 10:
            lines.append(delimiter.join(map(format_field, columns)))
            for index in range(0 if file_id % 10 == 5 else 12):
                cells = {
                    name: rng.choice([*EDGE_CASE_NUMBERS, *"123456789"])
                    for name in columns
                }
                cells |= {name: rng.choice(IDS[:12]) for name in headers[mission][:2]}
                cells |= {
                    name: rng.choice(DISPOSITIONS) for name in columns if "disp" in name
                }
                cells |= dict.fromkeys(
                    ("koi_depth", "pl_trandep"), file_depths[index % len(file_depths)]
                )
                lines.append(
                    delimiter.join(format_field(cells[name]) for name in columns)
                )
            if file_id % 2 == 0:
                valid_line = lines[-1]
                lines += [
                    valid_line,
                    valid_line + delimiter,
                    valid_line + "#, note",
                    valid_line.rpartition(delimiter)[0],
                ]
                lines += [
                    delimiter,
                    *EDGE_CASE_LINES,
                    *(f"1{delimiter}{line}" for line in EDGE_CASE_LINES),
                ]
        exported_at = START_TIME + timedelta(days=rng.randrange(4))
        rows += [
            dict(
                file_id=file_id,
                line_no=line_no,
                mission=mission,
                exported_at=exported_at,
                line=text,
            )
            for line_no, text in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_training_rows(rng: random.Random) -> list[dict]:
    object_ids = [
        *IDS,
        "NA",
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        '"',
        "\ttab",
    ]
    rows = []
    for row_id in rng.sample([*range(-50, 150), *range(2**62, 2**62 + 50)], 160):
        special_values = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
        row = {
            name: (
                rng.choice(special_values)
                if rng.random() < 0.08
                else round(rng.uniform(-2, 25), 1)
            )
            for name in FEATURES
        }
        row |= {flag: rng.choice([0.0, 0.0, 0.0, 1.0, None]) for flag in FLAGS}
        row |= {
            "ror": 0.5 if not rows else None,
            "a_over_rstar": rng.choice(special_values[:2]),
        }
        row |= {"a_au": 0.1, "teq_k": row["dur_h"] and 2_454_833 - 3 * row["dur_h"]}
        rows.append(
            {
                "row_id": row_id,
                "mission": rng.choice(
                    ["KEPLER", "K2", "TESS", "TESS", "tess", "", None]
                ),
                "object_id": rng.choice(object_ids),
                "label": rng.choice(
                    ["1", "1.0", "0", "0.0"] * 3 + ["NA", "", None, "1.00", " 1"]
                ),
                **row,
            }
        )
    rows[0]["label"] = "1"
    return rows


def _generate_past_predictions(rng: random.Random) -> list[dict]:
    scores = [None, math.nan, math.inf, -0.0, 0.0, 0.3, 0.5, 0.7, 0.71, 1.0, 1.5, -0.25]
    rows = []
    for study_id in (1, 2, 5, 9):
        for model_name in [
            *MODEL_NAMES,
            "extra_trees",
            rng.choice(["a/b=é %", "", "Z"]),
        ]:
            labels = rng.choice([[0, 1, 1, 0, 1, None, 2]] * 5 + [[1], [0], [None]])
            rows += [
                {
                    "study_id": study_id,
                    "model_name": model_name,
                    "object_no": rng.randrange(20),
                    "mission": rng.choice(["KEPLER", "TESS", None]),
                    "fold": rng.choice([0, 1, 2, None] if study_id > 1 else [4]),
                    "label": rng.choice(labels),
                    "predicted": rng.choice([0, 1, 1, 0, None, -1]),
                    "score": rng.choice([*scores, *(rng.random() for _ in range(12))]),
                }
                for _ in range(rng.choice([1, 32, 60, 60, 60]))
            ]
    return rows + rows[:40]


def _generate_score_requests(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        values = [0, 1, True, False, "2.5", 7.1, 10, 600.5, 5500]
        return {
            name: rng.choice(values)
            for name in rng.sample([*FEATURES, "snrr"], rng.randrange(22))
        }

    requests = [
        (endpoint, body)
        for body in EDGE_CASE_BODIES
        for endpoint in ("single", "batch")
    ]
    for _ in range(40):
        body = {
            "features": generate_record(),
            "data": [generate_record() for _ in range(rng.randrange(5))] * 2,
        }
        body["model_name"] = rng.choice(
            [*MODEL_NAMES, *MODEL_NAMES, "extra_trees", "Stacking"]
        )
        requests.append((rng.choice(["single", "batch"]), json.dumps(body)))
    rows = [
        {
            "request_id": request_id,
            "received_at": _random_timestamp(rng),
            "endpoint": endpoint,
            "body": body,
        }
        for request_id, (endpoint, body) in enumerate(requests)
    ]
    return rows + rng.choices(rows, k=60)


def _random_timestamp(rng: random.Random) -> datetime | None:
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
    return rng.choice(
        [
            None,
            before_epoch,
            *(START_TIME + timedelta(minutes=30 * n) for n in range(8)),
        ]
    )


def _generate_form_entries(rng: random.Random) -> list[dict]:
    sunlike_defaults = "3.52 2.5 1200 0.3 0.1 1.08 0.05 10 388 1500 5777 4.4 1 1 0 15 15.3 0 0 0 0".split()
    return [
        {
            "entry_id": entry_id,
            "submitted_at": _random_timestamp(rng),
            "model_name": rng.choice(
                [*MODEL_NAMES, None, None, "error", "three_class"]
            ),
            "threshold": rng.choice([None, 0, 50, 90, 100, -3, 101]),
            **{
                name: (
                    rng.choice(FORM_INPUT_TEXTS)
                    if rng.random() < entry_id / 200
                    else default
                )
                for name, default in zip(FEATURES, sunlike_defaults, strict=True)
            },
        }
        for entry_id in range(150)
    ]


def write_edge_case_tables(output_dir: str, settings_dir: str, seed: int = 7) -> None:
    """Write all input tables, using the schemas, settings and saved models in ``settings_dir``."""
    rng = random.Random(seed)

    def build_catalog(name: str, disposition_col: str, depths: tuple) -> list[dict]:
        return _catalog(
            rng,
            pq.read_schema(f"{settings_dir}/{name}.parquet").names,
            disposition_col,
            depths,
        )

    copy_with_replaced_tables(
        settings_dir,
        output_dir,
        kepler_catalog=build_catalog(
            "kepler_catalog", "koi_disposition", ("0.1", "0.3", "inf")
        ),
        k2_catalog=build_catalog("k2_catalog", "disposition", ("1",)),
        tess_catalog=build_catalog("tess_catalog", "tfopwg_disp", ("0.1", "0.31", "x")),
        export_lines=_generate_export_lines(rng),
        training_rows=_generate_training_rows(rng),
        past_predictions=_generate_past_predictions(rng),
        score_requests=_generate_score_requests(rng),
        form_entries=_generate_form_entries(rng),
    )
