"""A small care network dataset made up mostly of edge cases.

All people and records are synthetic, and the corrupted text is deliberate. Values are sampled from
small pools, so ties, duplicates and exact halves are common. The data is skewed: one patient,
doctor, prescription and birth date each account for about a third of the rows.
"""

import datetime
import random

from tests.support import parse_utc

MAX_LONG = 2**63 - 1
PATIENT_IDS = [1] * 20 + list(range(2, 40)) + [0, -5, MAX_LONG]
DOCTOR_IDS = [7, 7, 7, 8, 9, 10, -1, MAX_LONG, None]
PRESCRIPTION_ID_POOL = [1] * 14 + list(range(2, 26)) + [0, -3, MAX_LONG, None]
MEDICINE_ID_POOL = [100] * 7 + list(range(101, 113)) + [9, -2, None]

DAY_OFFSETS = (
    0,
    7,
    15,
    30,
    41,
    42,
    60,
    61,
    72,
    91,
    101,
    102,
    131,
    366,
    407,
    408,
    420,
    438,
    500,
)
VISIT_DATES = [
    (datetime.date(2023, 11, 20) + datetime.timedelta(days=offset)).isoformat()
    for offset in DAY_OFFSETS
]
MALFORMED_DATES = [
    None,
    "",
    "2024-2-5",
    "2024-10-1",
    "02024-01-05",
    "+2024-01-05",
    "2024-01-05-b",
    "2024-01-05-",
    "2024-13-45",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "10000-01-01",
    "2024-01",
    "2024/01/05",
    " 2024-01-05",
    "2024-01-05 09:30",
    "-2024-01-05",
    "2024-2147483648-1",
    "2147483647-1-1",
    "２０２４-01-05",
]
BIRTH_DATES = ["1999-03-14"] * 8 + [
    *(
        "1999-12-31",
        "2000-01-01",
        "1950-06-30",
        "1900-01-01",
        "2099-01-01",
        "2024-01-19",
    ),
    *(
        "1999-1-5",
        "01999-01-01",
        "1999-13-45",
        "1999-01-01-b",
        "1999-01",
        "1999/01/01",
        "",
        None,
    ),
]
DIAGNOSIS_TEXTS = ["Flu"] * 9 + [
    *(
        "Cold",
        "Cold",
        "Cold",
        "flu",
        " FLU  ",
        "Hay  fever",
        "hay fever",
        "a;b",
        "Flu!",
        "",
        " ",
    ),
    *("Café cough", "Cafe\u0301 cough", "Грипп", "Ａ", "\U0001f912", "x" * 3000, None),
]
NAMES = [
    *(
        "Ada Vale",
        " ada vale ",
        "ADA VALE",
        "Ada Vail",
        "Adda Vale",
        "Ida Valee",
        "Ada",
        "A",
        "Bo",
    ),
    *(
        "Zoë Marsh",
        "Zoe\u0308 Marsh",
        "Zoe Marsh",
        "Ива Лес",
        "Ива Лесс",
        "\U0001f912o",
    ),
    *("Cy Thornquist", "Cy Thronquist", "y Thornquis", "", "  ", None),
]
ADDRESSES = [
    *(
        "1 Elm St Northwick",
        "2 Oak St NORTHWICK  ",
        "3 Ash St Southby",
        "Southby",
        "4 Fir St Örby",
    ),
    *(f"{number} Yew St Westholm" for number in range(30)),
    *("", "   ", None),
]
DOSAGES = [
    *(
        "5mg",
        "2.5 mg at night",
        " 1G ",
        "40mcg/day",
        "007  MCG",
        "0mg",
        "5mgs",
        "5.mg",
        ".5g",
    ),
    *("5 ml", "5\tmg", "5µg", "as needed", "", None),
]
# Patients last seen years ago. Only 900 and 901 have dates that are all valid and before 2023.
LAPSED_VISITS = [
    *[(900, 1, "2022-12-31", "Flu", 900)] * 2,
    *(
        (901, 1, "2020-02-29", None, prescription_id)
        for prescription_id in (None, 99, 901)
    ),
    *((902, 1, date, "Flu", 901) for date in ("2022-01-01", None)),
    (903, 1, "2022-1-1", "Flu", 903),
    (904, 1, "2023-01-01", "Flu", 904),
]


def _random_id_string(rng: random.Random, value: int | None) -> str:
    text = "" if value is None else str(value)
    edge_cases = [
        f"00{text}",
        f"+{text}",
        f" {text}",
        f"{text}.0",
        "x1",
        "７",
        str(MAX_LONG + 1),
    ]
    return rng.choice([text] * 40 + [f"0{text}"] * 4 + edge_cases)


def _lines(
    rng: random.Random, records: list[tuple], id_positions: set[int]
) -> list[tuple]:
    timestamps = [
        parse_utc(f"{day}T00:00") + datetime.timedelta(hours=hours, microseconds=micros)
        for day in ("2023-12-04", "2024-01-04", "2024-03-04")
        for hours in (0, 13, 168)
        for micros in (-1, 0)
    ]
    raw_lines = [
        "",
        "id,name,address,born",
        ",,,",
        ",,,,",
        "\ufeff1,2,2024-01-05,1999-01-01",
    ]
    for record in records:
        fields = [
            _random_id_string(rng, value) if position in id_positions else value or ""
            for position, value in enumerate(record)
        ]
        line = ",".join(fields)
        quoted = ",".join(
            [*fields[:-2], f' "{fields[-2]}, rear"', fields[-1].replace("-", "/")]
        )
        malformed = [
            f"{line},",
            f"{line},more",
            ",".join(fields[:-1]),
            quoted,
            f'"{line}',
        ]
        raw_lines += [rng.choice([line] * 20 + malformed)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(raw_lines)
    return [
        (3 * index - 9, rng.choice(timestamps), text)
        for index, text in enumerate(raw_lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    diagnosis_pools = (
        PATIENT_IDS,
        DOCTOR_IDS,
        VISIT_DATES * 4 + MALFORMED_DATES,
        DIAGNOSIS_TEXTS,
        PRESCRIPTION_ID_POOL,
    )
    patient_pools = (
        PATIENT_IDS[10:] + list(range(50, 90)),
        NAMES,
        ADDRESSES,
        BIRTH_DATES,
    )
    prescription_pools = (PRESCRIPTION_ID_POOL[4:-1] + [77], MEDICINE_ID_POOL, DOSAGES)
    diagnoses = (
        sample_rows(500, *diagnosis_pools) + [(2, 8, "2024-03-01", "Cold", 99)] * 40
    )
    return {
        "patients": sample_rows(110, *patient_pools)
        + [(n, None, None, None) for n in (900, 900, 902, 905)],
        "prescriptions": sample_rows(100, *prescription_pools)
        + [(n, None, None) for n in (99, 900, 900, 901, 903)],
        "diagnoses": diagnoses + LAPSED_VISITS,
        "patient_lines": _lines(rng, sample_rows(120, *patient_pools), {0}),
        "prescription_lines": _lines(rng, sample_rows(50, *prescription_pools), {0, 1}),
        "diagnosis_lines": _lines(
            rng, sample_rows(300, *diagnosis_pools) + diagnoses[:60], {0, 1, 4}
        ),
    }
