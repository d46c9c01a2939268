"""Small synthetic versions of the standard tables in which nearly every row is an edge case."""

import math
import random
from datetime import datetime

from tests.builders import (
    DEFAULT_SENSOR_VALUES,
    make_batch_request,
    call,
    item,
    labelled,
    prediction,
    make_reading,
    make_release,
    make_upload,
)
from wearwatch.schema import (
    AIR_TEMPERATURE,
    HUMIDITY,
    LABELS,
    MODE_FLAGS,
    MODES,
    READING_COLUMNS,
    SENSORS,
    TORQUE,
    TOOL_WEAR,
)

EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "12d",
    "0x1F",
    "1,5",
    "４２",
    "7\n",
    '"a",\r\nb\\',
    " 2.5E2 ",
    "-3",
    "+.5",
]
EDGE_CASE_CELLS += ["0", "-0", "100", "250", "249.9", "320", "120", "5000."]
MACHINE_TYPES = ["L"] * 6 + ["M"] * 3 + ["H", "H", None, "l", "M ", "", "é", "Ｚ", "😀"]
MACHINE_IDS = ["L1"] * 4 + ["l1", "L1 ", "M2", "H3", "", None]
LABEL_VARIANTS = (
    ["0", "N", "NÃO", "nao", "False"] * 6
    + ["1", "Sim", "TRUE"] * 4
    + ["y", "-", None, "1.0", " sim"]
)
PROBABILITIES = [
    0.0,
    -0.0,
    0.07,
    0.125,
    0.29,
    0.3,
    0.5,
    0.58,
    0.7,
    1.0,
    1.5,
    -0.2,
    None,
    math.nan,
    math.inf,
    -math.inf,
]


def _random_cells(rng):
    cells = {
        sensor: (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.12
            else f"{value * rng.uniform(0.97, 1.03):.2f}"
        )
        for sensor, value in DEFAULT_SENSOR_VALUES.items()
    }
    if rng.random() < 0.9:
        cells[TOOL_WEAR] = str(rng.randrange(300))
    return {
        "id_produto": rng.choice(MACHINE_IDS),
        "tipo": rng.choice(MACHINE_TYPES),
        **cells,
    }


def _labelled_readings(rng):
    rows = [
        labelled(
            3 * n,
            **_random_cells(rng),
            **{label: rng.choice(LABEL_VARIANTS) for label in LABELS},
        )
        for n in range(240)
    ]
    rows += [labelled(1000 + n, tipo="P", **{TORQUE: None}) for n in range(3)]
    null_row = dict.fromkeys(["id_produto", "tipo", *SENSORS, *LABELS])
    for i, cells in enumerate(
        [
            {},
            {"tipo": "L"},
            {AIR_TEMPERATURE: "300", "fa": "1"},
            {AIR_TEMPERATURE: "300", "fa": "1", "fp": "0"},
        ]
    ):
        rows.append({**null_row, "id": 2000 + i, **cells})
    return rows + [{**null_row, "id": 2010, "tipo": "A", "fdf": "1"}]


def _scoring_readings(rng):
    rows = [make_reading(5000 + n, **_random_cells(rng)) for n in range(120)]
    rows += [
        make_reading(6000, tipo="X"),
        make_reading(6001, tipo="P", **{TORQUE: None}),
        make_reading(6002, **{HUMIDITY: "100"}),
    ]
    return rows + rows[:5] + [rows[7]] * 40


def _probability(rng):
    return rng.choice(PROBABILITIES) if rng.random() < 0.5 else rng.random() ** 3


def _random_flags(rng, names):
    return {name: rng.choice([0] * 30 + [1] * 9 + [None, 2]) for name in names}


def _past_predictions(rng):
    flag_columns = ["falha_predita", *MODE_FLAGS.values()]
    days = [0, 1, 2, 7, 8, 20]
    rows = [
        prediction(
            7000 + n,
            _probability(rng),
            rng.choice(days),
            **_random_cells(rng),
            **_random_flags(rng, flag_columns),
        )
        for n in range(200)
    ]
    rows += [
        prediction(7000 + n, _probability(rng), 30, **_random_cells(rng))
        for n in range(20)
    ]
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    rows.append(prediction(7500, 0.4, scored_at=datetime(2026, 3, 8, 2, 30, 0, 123456)))
    rows.append(
        prediction(
            7501,
            None,
            tipo="Q",
            falha_predita=None,
            scored_at=datetime(2026, 3, 9, 23, 59, 59),
        )
    )
    return rows + rows[:8] + [prediction(6999, 1.5)] * 7


def _holdout_scores(rng):
    flag_columns = [*LABELS, "falha_predita", *MODE_FLAGS.values()]
    overrides_by_model = {
        "plain": {},
        "Plain": {"probabilidade_falha": 0.5},
        "no_modes": dict.fromkeys(MODE_FLAGS.values()),
        "no_failures": dict.fromkeys(["falha_maquina", "falha_predita", *MODES], 0),
        "no_labels": {"falha_maquina": None},
    }
    rows = [
        {
            "id": n,
            "model_name": name,
            "tipo": rng.choice(MACHINE_TYPES),
            "probabilidade_falha": _probability(rng),
        }
        | _random_flags(rng, flag_columns)
        | overrides
        for name, overrides in overrides_by_model.items()
        for n in range(80)
    ]
    return rows + rows[:10]


def _api_requests():
    edge_case_items = [
        item(**{TOOL_WEAR: 500}),
        item(**{TOOL_WEAR: 200}),
        item(**{TOOL_WEAR: 500.1, "tipo": "l"}),
        item(**{TOOL_WEAR: " 2.5E2"}),
        item(**{TOOL_WEAR: "12d", TORQUE: None}),
        item(**{AIR_TEMPERATURE: [300], TORQUE: True, TOOL_WEAR: {"a": 1}}),
        item(tipo=5),
        item(tipo=["L"]),
        item(tipo="L\n"),
        item(origem={"tipo": "X"}),
        {"Tipo": "L"},
        {},
    ]
    bodies = [
        *edge_case_items,
        None,
        "",
        "null",
        "[]",
        '"text"',
        "5",
        '{"tipo": "L"',
        "tipo=L",
        '{"tipo": "L"} x',
    ]
    rows = [call(i, body, day=i - 4) for i, body in enumerate(bodies)]
    batches = [
        [],
        [item()],
        [item(**{TOOL_WEAR: 25 * n}) for n in range(14)],
        edge_case_items,
        [None, 5, "x", [item()], item()],
    ]
    rows += [
        make_batch_request(100 + i, items, day=3 * i)
        for i, items in enumerate([*batches, None, "x", {}])
    ]
    rows += [
        call(200, item(), "/predict/batch"),
        call(201, item(), "/Predict"),
        call(202, {"machines": [item()]}),
    ]
    rows += [call(300 + day, item(), day=day) for day in range(-2, 14)]
    return rows + rows[:3] + [rows[23]] * 20


def _uploaded_files():
    header = ",".join(READING_COLUMNS)
    valid_fields = "L1,L,299,309.5,88,1500,40,210"
    lines = [
        f"3,{valid_fields}",
        "",
        '4,"a, ""b""",M,"299",309.5,88, 1500 ,40,0',
        f"x,{valid_fields}",
        f"5,{valid_fields},extra",
        "6,short",
    ]
    lines += [
        f'7,"open,{valid_fields}',
        f"{'9' * 19},{valid_fields}",
        f"008,{valid_fields}",
        "9,,,,,,,,",
        f"3,{valid_fields}",
        f"10,a\\b{valid_fields}",
    ]
    scoring_csv = "\n".join([header, *lines])
    labelled_header = "FA (Falha Aleatoria),id,turno,falha_maquina,tipo,tipo,fdf"
    predictions_header = (
        "id,falha_predita,probabilidade_falha,FP (Falha Potencia)_predito"
    )
    return [
        make_upload(1, "scoring", scoring_csv),
        make_upload(
            2, "scoring", "\ufeff" + scoring_csv.replace("\n", "\r\n") + "\r\n"
        ),
        make_upload(3, "scoring", None),
        make_upload(4, "scoring", ""),
        make_upload(5, "scoring", header),
        make_upload(6, "scoring", f"\n{scoring_csv}"),
        make_upload(7, "labelled", scoring_csv, day=1),
        make_upload(
            8,
            "labelled",
            f"{labelled_header}\nsim,3,B,1,H,M,1\n-,900,B,,M,H,1\n0,900,C,N,L,H,1\n1,9,A,y,L,L,1\n",
        ),
        make_upload(9, "labelled", f"{labelled_header}\n1,9,A,y,M,L,1\n", day=1),
        make_upload(10, "labelled", "tipo,torque\nL,40\n"),
        make_upload(
            11,
            "predictions",
            f"{predictions_header}\n1,1.0,0.25,0.0\n2,2,1.5,-1\n3,0.5,NaN,3e9\n4,,,x\n5,1e0, .5 ,1\n",
        ),
        make_upload(12, "other", scoring_csv),
    ]


def _model_releases():
    return [
        make_release(1, day=0),
        make_release(2, day=2, scaler_mean=None),
        make_release(3, day=6),
        make_release(4, day=4),
        make_release(5, day=7, scaler_scale=[1.0] * 11 + [0.0]),
        make_release(
            6,
            day=8,
            coefficients=[0.01 * n for n in range(12)],
            scaler_scale=[1e3] * 12,
        ),
        make_release(7, day=9, intercept=math.nan),
        make_release(8, day=10, coefficients=[1.0] * 11 + [None]),
        make_release(9, day=11, scaler_mean=[math.inf] * 12),
        make_release(10, day=12, coefficients=[1.0] * 13),
    ]


def make_edge_case_tables():
    rng = random.Random(11)
    return {
        "labelled_readings": _labelled_readings(rng),
        "scoring_readings": _scoring_readings(rng),
        "past_predictions": _past_predictions(rng),
        "holdout_scores": _holdout_scores(rng),
        "api_requests": _api_requests(),
        "uploaded_files": _uploaded_files(),
        "model_releases": _model_releases(),
    }
