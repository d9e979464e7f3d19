"""Small source tables for tests. All persons, notes, cards and malformed strings are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from screenline.catalog import PROFILES
from screenline.catalog.fields import TEXT, TIME, CodedField, ValueField
from screenline.programme import RUN_DATE
from screenline.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string)


def pack_answers(*answers: str) -> str:
    return " ## ".join(f"!!{answer}!!" for answer in answers)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows of a source table to a Parquet file. Omitted columns are null."""
    columns = (column.split() for column in TABLES[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type, *_ in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Clinic:
    """Test data builder that collects rows and saves snapshots of all source tables on demand."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows: dict[str, list[dict]] = {table: [] for table in TABLES}
        self._snapshots = 0

    def add(self, table: str, **row) -> dict:
        self.rows[table].append(row)
        return row

    def person(self, person_id: int, **columns) -> dict:
        return self.add("person", person_id=person_id, **columns)

    def attribute(
        self, person_id: int, type_id: int, value: str | None, voided: int = 0
    ) -> dict:
        columns = {
            "person_attribute_type_id": type_id,
            "value": value,
            "voided": voided,
        }
        return self.add("person_attribute", person_id=person_id, **columns)

    def location(self, location_id: int, parent_id: int | None = None) -> dict:
        columns = {"uuid": f"loc-{location_id}", "parent_location_id": parent_id}
        return self.add("locations", location_id=location_id, **columns)

    def encounter(
        self,
        encounter_id,
        person_id,
        event_time,
        obs=None,
        *,
        form=69,
        location_id=10,
        **columns,
    ) -> dict:
        return self.add(
            "flat_obs",
            encounter_id=encounter_id,
            person_id=person_id,
            encounter_datetime=event_time,
            encounter_type=form,
            location_id=location_id,
            obs=obs,
            **{"max_date_created": event_time, **columns},
        )

    def lab(self, encounter_id, person_id, event_time, obs=None, **columns) -> dict:
        return self.add(
            "flat_lab_obs",
            encounter_id=encounter_id,
            person_id=person_id,
            test_datetime=event_time,
            obs=obs,
            **{"encounter_type": 99999, "max_date_created": event_time, **columns},
        )

    def queue(self, table: str, *person_ids: int | None) -> None:
        for person_id in person_ids:
            self.add(table, person_id=person_id)

    def save(self) -> str:
        self._snapshots += 1
        snapshot_dir = self.folder / f"snapshot-{self._snapshots}"
        for table, rows in self.rows.items():
            write_rows(table, rows, snapshot_dir / f"{table}.parquet")
        return str(snapshot_dir)


# Boundary values on both sides of every day threshold used by the jobs.
GAP_DAYS = (
    0,
    0,
    0,
    1,
    7,
    8,
    30,
    31,
    60,
    61,
    89,
    90,
    91,
    180,
    181,
    364,
    365,
    366,
    540,
    541,
)
TIMES_OF_DAY = (
    time(0),
    time(0),
    time(0, 30),
    time(9),
    time(9),
    time(17),
    time(23, 59, 59, 999999),
)
NUMERIC_EDGE_CASES = (
    *(
        "0",
        "1",
        "3",
        "7",
        "007",
        "127",
        "127.5",
        "-128.4",
        "-128.5",
        "2.5",
        "-2.5",
        "-0.4",
    ),
    *(
        "40000",
        "3000000000",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 45,
        "0" * 45 + "1",
    ),
    *(
        "",
        " 3",
        "3 ",
        "3\n",
        "+3",
        "1e2",
        "3.",
        ".5",
        "1,200",
        "<40",
        "40 copies",
        "３",
        "two",
    ),
)
DATETIME_EDGE_CASES = (
    *(
        "",
        "2021-02-30",
        "2021-13-01",
        "0999-01-01",
        "1000-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2021-3-8",
        "2021-03",
        "2021-03-08 24:00:00",
        "2021-03-08 10:00:60",
        "2021-03-08T10:00:00",
    ),
    *("2018-11-04 00:30:00", "2020-02-29", "2021-03-08 ", "2021-03-08\n", "08/03/2021"),
)
TEXT_EDGE_CASES = (
    *(
        "",
        " padded ",
        "NULL",
        "\\N",
        "a=b",
        "a ## b",
        "a!!b",
        "!",
        "tab\there",
        "one\r\ntwo",
    ),
    *(
        "back\\slash\\n",
        'say "so"',
        "é|😀",
        "～",
        "x ## ## !!9434=703",
        "y!!5096=2020-01-01",
    ),
    "z" * 3000,
)
NOISE_TOKENS = (
    "",
    "##",
    "!!",
    "!!=1!!",
    "!!9434!!",
    " !!9434=664!!",
    "!!15624=3!!",
    "!!7484=11150!!",
)
COMMON_ANSWERS = {
    9434: (664, 703, 703, 6971),
    6709: (664, 703, 703, 1067),
    11761: (10756, 11759, 11759, 10115),
    10380: (1107, 7466, 7466, 7147, 11757, 1667),
    10402: (9434, 10420, 885, 2322),
    9590: (1115, 7469, 7470, "7469x"),
    7645: (1115, 7424, 7216, 7421),
    9868: (9852, 9856, 1, 1),
    9859: (1065,),
}
WALK_IN_PERSON_ID = 1


def make_edge_case_clinic(folder: Path, seed: int = 7) -> Clinic:
    """Build edge-case tables, skewed so one person and one location hold a third of the rows."""
    clinic, rng = Clinic(folder), random.Random(seed)
    _add_locations_and_persons(clinic, rng)
    _add_histories(clinic, rng)
    _add_changes(clinic, rng)
    for table_name in (
        "flat_current",
        "flat_current",
        "flat_by_form",
        "Flat_current",
        "flat_draft",
        None,
    ):
        watermark_row = (
            None if table_name == "flat_draft" else rng.choice(clinic.rows["flat_obs"])
        )
        log_row = {
            "table_name": table_name,
            "date_updated": watermark_row and watermark_row["encounter_datetime"],
        }
        clinic.rows["flat_log"] += [log_row] * rng.choice((1, 2))
    clinic.queue(
        "build_queue",
        None,
        WALK_IN_PERSON_ID,
        WALK_IN_PERSON_ID,
        9999,
        *rng.choices(range(-3, 70), k=40),
    )
    clinic.queue("sync_queue", *rng.sample(range(-3, 70), 6))
    return clinic


def _random_datetime(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, rng.choice(TIMES_OF_DAY))


def _random_optional_datetime(
    rng: random.Random, non_null_rate: float
) -> datetime | None:
    day = RUN_DATE + timedelta(days=rng.choice(GAP_DAYS) * rng.choice((-3, -1, -1, 1)))
    return _random_datetime(rng, day) if rng.random() < non_null_rate else None


def _add_locations_and_persons(clinic: Clinic, rng: random.Random) -> None:
    # Covers a chain, a cycle with a child node, a self-reference and a missing parent.
    parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
        7: 8,
        8: 9,
        9: 7,
        10: 9,
        11: 11,
        12: 99,
    }
    for location_id, parent_id in parents.items():
        clinic.location(location_id, parent_id)
    birthdates = [
        "1900-01-01",
        "1972-02-29",
        "1996-06-15",
        "1996-06-16",
        "2023-12-15",
        "2023-12-16",
    ]
    birthdates += [
        "2024-12-14",
        "2024-12-15",
        "2026-01-31",
        *(f"{y}-03-01" for y in range(1965, 2005, 3)),
    ]
    for person_id in range(-3, 66):
        clinic.person(
            person_id,
            gender=rng.choice(("F", "F", "F", "M", "m", "", None)),
            birthdate=rng.choice([None, *map(date.fromisoformat, birthdates)]),
            death_date=_random_optional_datetime(rng, 0.3),
            date_changed=_random_optional_datetime(rng, 0.1),
            date_voided=_random_optional_datetime(rng, 0.1),
        )
    for _ in range(25):
        flag = rng.choice(("true", "TRUE", "tRue", " true", "true\n", "false", None))
        clinic.attribute(
            rng.randrange(2, 70), rng.choice((28, 28, 27)), flag, rng.choice((0, 0, 1))
        )
    for _ in range(110):
        card_template = rng.choice(
            ("card-{}", " CARD-{} ", "card-{}", "É{}", "é{}", "\tcard-{}", "N/A", " ")
        )
        value = card_template.format(rng.randrange(12))
        clinic.attribute(
            rng.randrange(-3, 70), rng.choice((10, 40)), value, rng.choice((0, 0, 0, 1))
        )


def _form(rng: random.Random, day: date) -> tuple[str | None, str | None]:
    fields = [field for profile in PROFILES.values() for field in profile.fields]

    def random_date_string() -> str:
        nearby_day = day + timedelta(
            days=rng.choice(GAP_DAYS) * rng.choice((1, 1, 1, -1))
        )
        return (
            rng.choice(DATETIME_EDGE_CASES) if rng.random() < 0.2 else str(nearby_day)
        )

    answers = [
        (c, rng.choice(a))
        for c, a in COMMON_ANSWERS.items()
        for _ in range(rng.randrange(3))
    ]
    answers += [
        (concept, random_date_string())
        for concept in (5096, 9728, 10060, 10061)
        if rng.random() < 0.8
    ]
    answers += [
        (concept, rng.choice(NUMERIC_EDGE_CASES))
        for concept in (5624, 1053, 856)
        if rng.random() < 0.6
    ]
    for field in rng.choices(fields, k=14):
        if isinstance(field, CodedField):
            answers.append((field.concept, rng.choice(field.answers)))
        elif isinstance(field, ValueField):
            candidates = {TEXT: TEXT_EDGE_CASES, TIME: [random_date_string()]}.get(
                field.sql_type, NUMERIC_EDGE_CASES
            )
            answers.append((field.concept, rng.choice(candidates)))
    tokens = [f"!!{concept}={value}!!" for concept, value in answers] + rng.sample(
        NOISE_TOKENS, rng.randrange(3)
    )
    rng.shuffle(tokens)
    obs = " ## ".join(tokens)
    obs_datetimes = pack_answers(
        *(
            f"{concept}={random_date_string()}"
            for concept, _ in [*answers[::2], (7381, None)]
        )
    )
    malformed_obs = (
        None,
        "",
        obs[: rng.randrange(len(obs))],
        obs.replace("!! ## !!", "!!", 2),
    )
    return rng.choice(malformed_obs) if rng.random() < 0.12 else obs, rng.choice(
        (obs_datetimes, obs_datetimes, None)
    )


def _add_histories(clinic: Clinic, rng: random.Random) -> None:
    encounter_ids = iter(rng.sample(range(-50, 5000), 2500))
    for person_id in [*range(-3, 70), *[WALK_IN_PERSON_ID] * 36]:
        end_date = rng.choice(
            (RUN_DATE, RUN_DATE, date(2025, 1, 1), date(2022, 2, 28), date(2018, 11, 4))
        )
        day = end_date - timedelta(days=rng.choice(GAP_DAYS))
        for _ in range(rng.randrange(12)):
            event_time, (obs, obs_datetimes) = _random_datetime(rng, day), _form(
                rng, day
            )
            entered_at = rng.choice(
                (
                    None,
                    event_time,
                    event_time + timedelta(days=rng.choice(GAP_DAYS), seconds=-0.5),
                )
            )
            row = clinic.encounter(
                next(encounter_ids),
                person_id,
                event_time,
                obs,
                form=rng.choice((69, 69, 69, 69, 69, 70, 147, 2)),
                location_id=rng.choice((None, 99, *range(1, 12), *[3] * 5)),
                visit_id=rng.choice((None, 5_000_000_000)),
                obs_datetimes=obs_datetimes,
                max_date_created=entered_at,
            )
            if rng.random() < 0.1:
                clinic.add("flat_obs", **{**row, "encounter_id": next(encounter_ids)})
            _add_lab_tests(clinic, rng, row)
            day -= timedelta(days=rng.choice(GAP_DAYS))


def _add_lab_tests(clinic: Clinic, rng: random.Random, encounter: dict) -> None:
    ids = {name: encounter[name] for name in ("encounter_id", "person_id")}
    event_time = encounter["encounter_datetime"]
    if rng.random() < 0.9:
        header = {"encounter_id": ids["encounter_id"], "patient_id": ids["person_id"]}
        clinic.add(
            "encounter", **header, date_changed=_random_optional_datetime(rng, 0.02)
        )
    if rng.random() < 0.6:
        orders = rng.choice(
            (None, "", "856", "856 ## 885", "885 ##  ## 885", " 856", "2322 ## 856")
        )
        clinic.add(
            "flat_orders",
            **ids,
            orders=orders,
            max_date_created=rng.choice((None, event_time, event_time)),
        )
    if rng.random() < 0.7:
        tested_at = _random_datetime(
            rng,
            event_time.date()
            + timedelta(days=rng.choice(GAP_DAYS) * rng.choice((1, -1))),
        )
        hpv = f"2322={rng.choice((664, 703, 1138))}"
        results = rng.sample(
            (f"856={rng.choice(NUMERIC_EDGE_CASES)}", "856=50", "885=1115", hpv), 2
        )
        obs = rng.choice((None, pack_answers(*results), pack_answers(*results)))
        entered_at = rng.choice((None, tested_at, tested_at))
        row = clinic.lab(*ids.values(), tested_at, obs, max_date_created=entered_at)
        if rng.random() < 0.1:
            duplicate_overrides = {
                "encounter_id": row["encounter_id"] + 10_000,
                "encounter_type": None,
            }
            clinic.add("flat_lab_obs", **{**row, **duplicate_overrides})


def _add_changes(clinic: Clinic, rng: random.Random) -> None:
    targets = rng.sample(clinic.rows["flat_obs"], 50)
    targets += [{**row, "encounter_id": 6000 + n} for n, row in enumerate(targets[:12])]
    for change_id in range(130):
        row = rng.choice(targets)
        edits = (
            {},
            {"person_id": rng.randrange(-3, 70)},
            {
                "encounter_datetime": row["encounter_datetime"]
                - timedelta(days=rng.choice(GAP_DAYS))
            },
            {
                "location_id": rng.choice((None, 2)),
                "encounter_type": rng.choice((2, 69)),
            },
            {"obs": pack_answers("9434=6971"), "max_date_created": at("2030-01-01")},
        )
        change = {
            "change_id": change_id,
            "changed_at": _random_optional_datetime(rng, 1),
            **row,
            **rng.choice(edits),
        }
        change["deleted"] = rng.random() < 0.2
        clinic.rows["flat_obs_changes"] += [change] * rng.choice((1, 1, 2))
    rng.shuffle(clinic.rows["flat_obs_changes"])
