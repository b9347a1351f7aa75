"""Small company tables covering edge cases. All companies and data errors are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmfold.columns import CLUSTER, COUNTRY, ID, ID_L, ID_R, NAME, PROBABILITY

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "company_records": {
        ID: _LONG,
        "company_id": _TEXT,
        NAME: _TEXT,
        COUNTRY: _TEXT,
        "source_system": _TEXT,
    },
    "company_csv_lines": {"file_id": _LONG, "line_no": _LONG, "raw_line": _TEXT},
    "company_mentions": {
        "mention_id": _LONG,
        NAME: _TEXT,
        COUNTRY: _TEXT,
        "source_system": _TEXT,
        "document_ref": _TEXT,
        "seen_at": _TIME,
        "received_at": _TIME,
    },
    "company_changes": {
        "change_id": _LONG,
        ID: _LONG,
        "is_deleted": pa.bool_(),
        NAME: _TEXT,
        COUNTRY: _TEXT,
        "changed_at": _TIME,
    },
    "pair_scores": {
        ID_L: _LONG,
        ID_R: _LONG,
        PROBABILITY: pa.float64(),
        "scored_at": _TIME,
    },
    "pair_reviews": {
        "review_id": _LONG,
        ID_L: _LONG,
        ID_R: _LONG,
        "is_match": pa.bool_(),
        "reviewer": _TEXT,
        "reviewed_at": _TIME,
    },
    "legacy_clusters": {ID: _LONG, CLUSTER: _LONG},
}

_COMPANY_NAMES = (
    "Brelvane Pumps",
    "Brelvik Trading",
    "Quorstav Auto-Parts",
    "Tamzor & Sons Textiles",
    "Wärtholm Öl",
    "Гексынт Завод",
    "가람솔 전기",
    "ギチマン電機",
    "𠮷擁机械",
    "Ox",
    "The Very Long Established Northern Association of Independent Valve Makers",
)
_LEGAL_FORMS = ("", " Ltd", ", Inc.", " Co., Ltd.", " GmbH")
_EDGE_CASE_NAMES = (
    *(
        None,
        "",
        " \t",
        "\u3000",
        "***",
        "- -",
        "x",
        "Y",
        "a b",
        "ab",
        "ba",
        "_",
        "007",
        "1e3",
    ),
    *(
        "N/A",
        "NULL",
        "NA",
        "true",
        'The "Best" Co',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
    ),
    *(
        "\xa0Padded\u2009",
        "Cafe\u0301 Lune",
        "Café Lune",
        "x² Labs 🚚",
        "endless name " * 90,
    ),
)
_COUNTRIES = (
    *["US"] * 10,
    *["NA"] * 3,
    "KR",
    "KR",
    " us",
    "na\xa0",
    "U.S.",
    "000",
    "",
    None,
)
_SOURCES = ("registry", "registry", "webform", "Webform", "", None)
_PROBABILITIES = (0.0, 0.15, 0.3, 0.45, 0.4999, 0.5, 0.55, 0.7, 0.9, 1.0)
_INVALID_PROBABILITIES = (None, float("nan"), float("inf"), 1.5, -0.1)


def write(data_dir: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write all company tables to `data_dir` as Parquet. Tables missing from `rows` are empty."""
    for table, columns in SCHEMAS.items():
        row_dicts = [dict(zip(columns, row)) for row in rows.get(table, ())]
        arrow_table = pa.Table.from_pylist(row_dicts, pa.schema(columns))
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table.

    Covers nulls, duplicates, ties, extreme ids, a high-degree node and a long chain of matches.
    """
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 900), 220)]
    rng.shuffle(ids)
    company_ids = (
        None,
        "",
        "9",
        "10",
        "010",
        " 10",
        "c-1",
        "C-1",
        *map(str, range(100, 300)),
    )
    records = [
        (n, rng.choice(company_ids), *_random_company(rng), rng.choice(_SOURCES))
        for n in ids
    ]
    ids_with_orphans = [*ids, 5_000, 5_001]
    tables = {
        "company_records": records,
        "company_csv_lines": _make_csv_lines(rng),
        "company_mentions": _make_mentions(rng),
        "company_changes": _make_changes(rng, ids),
        "pair_scores": (scores := _make_scores(rng, ids_with_orphans)),
        "pair_reviews": _make_reviews(rng, ids_with_orphans, scores),
        "legacy_clusters": [
            (n, rng.choice((None, -1, -1, rng.randrange(40))))
            for n in ids_with_orphans[20:]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def add_typos(
    name: str, num_edits: int, rng: random.Random, alphabet: str = "aeoxz "
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to `name`."""
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        num_deleted, num_inserted = rng.choice(((0, 1), (1, 0), (1, 1)))
        name = (
            name[:pos] + rng.choice(alphabet) * num_inserted + name[pos + num_deleted :]
        )
    return name


def _random_company(rng: random.Random) -> tuple[str | None, str | None]:
    country = rng.choice(_COUNTRIES)
    draw = rng.random()
    if draw < 0.15:
        return rng.choice(("Unknown", "UNKNOWN ")), "US"
    if draw < 0.45:
        return rng.choice(_EDGE_CASE_NAMES), country
    words = (rng.choice(_COMPANY_NAMES) + rng.choice(_LEGAL_FORMS)).split()
    if rng.random() < 0.2:
        rng.shuffle(words)
    name = add_typos(" ".join(words), rng.choice((0, 0, 0, 1, 2, 3)), rng)
    return rng.choice((name, name, name.upper())), country


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick a timestamp from a small set so that ties are common."""
    return datetime(2025, 2, 26, tzinfo=UTC) + timedelta(hours=12 * rng.randrange(10))


def _make_mentions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            mention_id,
            *_random_company(rng),
            rng.choice(_SOURCES),
            rng.choice((None, "", f"DOC-{mention_id % 7}")),
            rng.choice(
                (
                    None,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                )
            ),
            _random_timestamp(rng),
        )
        for mention_id in range(-5, 500)
    ]
    return rows + rng.choices(rows, k=60)


def _make_changes(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    changed_ids = [*ids[:70], *range(2_000, 2_020)]
    rows = [
        (
            3 * n,
            rng.choice(changed_ids),
            rng.random() < 0.3,
            *_random_company(rng),
            _random_timestamp(rng),
        )
        for n in range(-4, 160)
    ]
    return rows + rng.choices(rows, k=15)


def _make_scores(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    chain = pairwise(ids[:40])
    star = ((ids[40], neighbour) for neighbour in ids[41:100])
    clique = combinations(ids[98:105], 2)
    rows = [
        (*pair, rng.choice(_PROBABILITIES[5:])) for pair in (*chain, *star, *clique)
    ]
    for _ in range(260):
        endpoints = rng.choices([*ids[90:], None], k=2)
        rows.append((*endpoints, rng.choice(_PROBABILITIES + _INVALID_PROBABILITIES)))
    rows += [(n, n, 0.9) for n in ids[-6:]]
    rows += [(b, a, rng.choice(_PROBABILITIES)) for a, b, _ in rng.choices(rows, k=50)]
    timestamped_rows = [(*row, _random_timestamp(rng)) for row in rows]
    return timestamped_rows + rng.choices(timestamped_rows, k=20)


def _make_reviews(
    rng: random.Random, ids: Sequence[int], scores: Sequence[tuple]
) -> list[tuple]:
    pairs = [row[:2] for row in rng.sample(scores, 90) if None not in row[:2]]
    pairs += [tuple(rng.choices(ids, k=2)) for _ in range(60)]
    pairs += [(b, a) for a, b in rng.choices(pairs, k=70)]
    labels = (True, True, False, False, None)
    reviewers = ("desk_1", "desk_2", None)
    return [
        (
            review_id,
            *pair,
            rng.choice(labels),
            rng.choice(reviewers),
            _random_timestamp(rng),
        )
        for review_id, pair in enumerate(pairs)
    ]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    headers = {
        -3: [COUNTRY, "remark", NAME, "company_id"],
        1: [NAME, COUNTRY],
        2: [ID, "company_id", NAME, COUNTRY, NAME],
        10: ["company_id", NAME, COUNTRY],
        11: [NAME.upper(), COUNTRY],
        14: [f"\ufeff{NAME}", COUNTRY],
        15: [],
    }
    malformed_lines = (
        "",
        " \t",
        "short",
        "a,b,c,d,e,f",
        '"cut off',
        '"a"b,US',
        '5" Valves,US',
        ",",
        '""',
    )
    files = {12: [f"{NAME},{COUNTRY}"], 13: [f'"{NAME},{COUNTRY}', "a,US", ""]}
    for file_id, header in headers.items():
        files[file_id] = lines = [_format_csv_line(header, quote_all=file_id == 10)]
        for _ in range(45):
            values = dict(zip((NAME, COUNTRY), _random_company(rng)))
            values["company_id"] = rng.choice(
                ("", "9", "10", " 010", str(rng.random()))
            )
            line = _format_csv_line(
                [values.get(column, "x") for column in header], file_id == 10
            )
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else line)
    return [
        (file_id, 3 * position - 2, line)
        for file_id, lines in files.items()
        for position, line in enumerate(lines)
    ]


def _format_csv_line(values: Sequence[str | None], quote_all: bool) -> str:
    def format_field(value: str) -> str:
        needs_quotes = quote_all or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(value or "") for value in values)
